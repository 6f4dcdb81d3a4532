"""Regex-based detection of personally identifiable information (PII)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayhouse.functions.arrays import length
from assayhouse.functions.logic import first_matching_label

# Regex for each PII entity type. If two match at the same position, the first listed takes precedence.
PATTERNS = {
    "url": r"https?://[!-~]+",
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "iban": r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}",
    "phone": r"\+[0-9][0-9 ()-]{7,}[0-9]",
    "card": r"[0-9]{4}([ -]?[0-9]{4}){3}",
    "ipv4": r"[0-9]{1,3}(\.[0-9]{1,3}){3}",
}

# If the email pattern fails at the start of a word, it fails throughout that word. Anchoring it there, or at
# the end of the previous match, gives the same matches and keeps the search linear on very long words.
_EMAIL_BOUNDARY = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
_COMBINED_PATTERN = "|".join(
    (PATTERNS | {"email": _EMAIL_BOUNDARY + PATTERNS["email"]}).values()
)
_NON_EMAIL_PATTERN = "|".join(
    pattern for name, pattern in PATTERNS.items() if name != "email"
)
# No match spans a newline, or other whitespace that is not followed by part of a number, so it is safe to
# split there. The delimiter also consumes the plain words that follow, because the first word of every match
# contains a digit, @ or /.
_CHUNK_DELIMITER = r"(?:\A|\s(?![0-9 ()-]))(?:[^0-9@/]*(?=\s|\z))?"


def find_pii(text: Column | str) -> Column:
    """Return non-overlapping ``(entity_type, matched_text)`` matches in text order, or null for null text.

    A match that fails checksum or range validation is dropped, but still consumes its span of the text.
    """
    chunks = F.array_remove(
        F.split(F.regexp_replace(text, _CHUNK_DELIMITER, "\n"), "\n"), ""
    )
    return F.filter(
        F.transform(F.flatten(F.transform(chunks, _extract_matches)), _classify_match),
        _is_valid_match,
    )


def count_pii(text: Column | str) -> Column:
    """Return the number of PII matches, or 0 for null text."""
    return length(find_pii(text))


def count_pii_in_texts(*texts: Column | str) -> Column:
    """Count PII matches across several texts. No match spans a newline, so they are joined and scanned once."""
    return count_pii(F.concat_ws("\n", *texts))


def _extract_matches(piece: Column) -> Column:
    """Extract candidate matches, skipping the email pattern for chunks without an ``@``.

    Retrying the email pattern after each of the many matches in a long number would take quadratic time.
    """
    all_matches, non_email_matches = (
        F.regexp_extract_all(piece, F.lit(pattern), 0)
        for pattern in (_COMBINED_PATTERN, _NON_EMAIL_PATTERN)
    )
    return F.when(piece.contains("@"), all_matches).otherwise(non_email_matches)


def _classify_match(match: Column) -> Column:
    conditions = {
        name: match.rlike(rf"\A(?:{pattern})\z") for name, pattern in PATTERNS.items()
    }
    return F.struct(
        first_matching_label(conditions).alias("entity_type"),
        match.alias("matched_text"),
    )


def _is_valid_match(hit: Column) -> Column:
    entity_type = hit["entity_type"]
    text = hit["matched_text"]
    return (
        F.when(entity_type == "iban", _passes_mod_97(text))
        .when(entity_type == "card", _passes_luhn(text))
        .when(
            entity_type == "ipv4",
            F.array_max(F.split(text, r"\.").cast("array<int>")) <= 255,
        )
        .otherwise(True)
    )


def _passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN checksum (ISO 7064).

    With the first four characters moved to the end and A-Z mapped to 10-35, the number must be 1 modulo 97.
    """
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return remainder == 1


def _passes_luhn(card_number: Column) -> Column:
    """Validate a Luhn checksum.

    With every second digit from the right doubled, the sum of all digits must be a multiple of 10.
    """
    digits = F.reverse(F.regexp_extract_all(card_number, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    weighted_digits = F.transform(digits, lambda digit, index: digit * (index % 2 + 1))
    digit_sum = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
    )
    return digit_sum % 10 == 0
