"""Text helpers for whitespace handling, tokenization and sentence splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_TERM = r"[\p{L}\p{N}]+"
_BETWEEN_TERMS = r"[^\p{L}\p{N}]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether text is empty or only Unicode whitespace. Returns null for null input."""
    return F.ltrim(text, F.lit(WHITESPACE)) == ""


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into non-empty tokens, in order and without normalization."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def terms(text: Column | str) -> Column:
    """Return the distinct lowercased alphanumeric tokens, or an empty array for null text."""
    # Tokenize before lowercasing, which can add a combining mark that would split a token in two.
    joined_tokens = F.array_join(
        F.regexp_extract_all(empty_if_null(text), F.lit(_TERM), 0), " "
    )
    return F.array_remove(F.array_distinct(F.split(F.lower(joined_tokens), " ")), "")


def replace_term(text: Column | str, term: Column, replacement: str) -> Column:
    """Replace all occurrences of one of the text's ``terms``, ignoring case and leaving the rest unchanged."""
    tokens = F.regexp_extract_all(text, F.lit(f"{_TERM}|{_BETWEEN_TERMS}"), 0)
    return F.array_join(
        F.transform(
            tokens,
            lambda token: F.when(F.lower(token) == term, replacement).otherwise(token),
        ),
        "",
    )


def split_statements(text: Column | str) -> Column:
    """Split text on ``.``, ``!``, ``?`` and newlines, keeping the segments that contain a term.

    Returns an empty array for null text.
    """
    return F.filter(
        F.split(empty_if_null(text), r"[.!?\n]"), lambda segment: segment.rlike(_TERM)
    )


def title_case(text: Column) -> Column:
    """Uppercase the first letter of each sequence of letters and lowercase the rest."""
    segments = F.split(text, r"(?<!\p{L})(?=\p{L})")
    capitalized = F.transform(
        segments,
        lambda segment: F.concat(
            F.upper(F.left(segment, F.lit(1))), F.lower(F.substr(segment, F.lit(2)))
        ),
    )
    return F.array_join(capitalized, "")


def dataset_name(file_path: Column | str) -> Column:
    """Return the base name of a file path without its ``.jsonl`` extension."""
    return F.regexp_replace(F.substring_index(file_path, "/", -1), r"\.jsonl\z", "")
