"""Strict JSON (RFC 8259) parsing into variant values, with accessors that never coerce types.

``from_json`` accepts single quotes and coerces numbers to strings, which would hide the defects that the
data quality checks must detect. These accessors return null unless the value has exactly the requested type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayhouse.functions.logic import let, translate

_VARIANT_TYPE_NAMES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "ARRAY": "array",
    "OBJECT": "struct",
}


def parse(text: Column | str) -> Column:
    """Parse text into a variant, or return null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as
    ``[text, sentinel]``, where the sentinel is the hash of the text. The sentinel is the second element only
    if the text is exactly one value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return let(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel, at(pair, "$[0]")
        ),
    )


def parse_object(text: Column | str) -> Column:
    """Parse text into a variant, or return null unless it is exactly one JSON object."""
    return F.get(parse_objects(F.array(text)), 0)


def parse_objects(texts: Column) -> Column:
    """Parse an array of strings, keeping only the elements that are exactly one JSON object."""
    return F.filter(F.transform(texts, parse), lambda value: is_object(value))


def is_object(value: Column | str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON object. Never returns null."""
    return F.try_variant_get(value, path, "struct<_: variant>").isNotNull()


def field_path(name: str) -> str:
    """Build the JSON path of a top-level field, quoted so that its name may contain dots or spaces."""
    return f'$["{name}"]'


def at(value: Column | str, path: str) -> Column:
    """Return the variant at ``path``: SQL null if it is missing, or a variant null for JSON null."""
    return F.try_variant_get(value, path, "variant")


def kind(value: Column | str) -> Column:
    """Return the type: ``null``, ``string``, ``boolean``, ``bigint``, ``double``, ``array`` or ``struct``."""
    return translate(
        F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0), _VARIANT_TYPE_NAMES
    )


def string_at(value: Column | str, path: str = "$") -> Column:
    """Return the JSON string at ``path``."""
    return F.when(
        _type_at(value, path) == "STRING", F.try_variant_get(value, path, "string")
    )


def boolean_at(value: Column | str, path: str = "$") -> Column:
    """Return the JSON boolean at ``path``."""
    return F.when(
        _type_at(value, path) == "BOOLEAN", F.try_variant_get(value, path, "boolean")
    )


def integer_at(value: Column | str, path: str = "$") -> Column:
    """Return the JSON number at ``path`` if it has no fraction or exponent and fits in 64 bits."""
    return F.when(
        _type_at(value, path) == "BIGINT", F.try_variant_get(value, path, "bigint")
    )


def number_at(value: Column | str, path: str = "$") -> Column:
    """Return the JSON number at ``path`` as a double."""
    is_number = _type_at(value, path).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, path, "double"))


def array_at(value: Column | str, path: str = "$") -> Column:
    """Return the JSON array at ``path`` as an array of variants."""
    return F.try_variant_get(value, path, "array<variant>")


def object_fields(value: Column | str) -> Column:
    """Return the top-level fields of a JSON object as a map."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def _type_at(value: Column | str, path: str) -> Column:
    return F.schema_of_variant(at(value, path))
