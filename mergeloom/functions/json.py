"""Typed access to parsed JSON records.

Records are parsed once into Spark's ``variant`` type, which keeps the exact JSON
type of every value. The helpers below read one field with the feed rules:
"the value when it is a JSON string, else null", "JSON integers only", "any
scalar as text" and so on. All of them are built-in expressions, so they stay in
the JVM and inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
INTEGER_TEXT = r"^-?[0-9]+$"
#: A decimal without a fraction is a number written like 1.0, but for integers too long for a bigint.
WHOLE_FRACTION = r"^DECIMAL\(([0-9]|1[0-8]),0\)$"


def _path(key: str) -> str:
    return "$" + "".join(f"['{part}']" for part in key.split(".")) if key else "$"


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; invalid JSON gives null, also where text follows a valid value.

    The parser stops after the first value, so the text is read as the first of two array elements;
    the second is the text's own hash, which no text holds at its end by chance."""
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(both, "$[1]", "string") == mark.cast("string")) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def get(v: Column, key: str = "") -> Column:
    """The variant at ``a.b.c`` (absent gives null; JSON null stays a variant null)."""
    return F.try_variant_get(v, _path(key), "variant")


def type_name(v: Column, key: str = "") -> Column:
    """Spark's name for the JSON type at ``key``: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(get(v, key))


def is_present(v: Column, key: str) -> Column:
    return get(v, key).isNotNull()


def is_null_or_absent(v: Column, key: str) -> Column:
    value = get(v, key)
    return value.isNull() | F.is_variant_null(value)


def string(v: Column, key: str = "") -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(type_name(v, key) == "STRING", F.try_variant_get(v, _path(key), "string"))


def integer(v: Column, key: str = "") -> Column:
    """The value when it is a JSON integer within bigint range, else null ('315+' and 1.5 give null)."""
    return F.when(type_name(v, key).isin(INTEGER_TYPES), F.try_variant_get(v, _path(key), "bigint"))


def boolean(v: Column, key: str = "") -> Column:
    """The value when it is a JSON boolean, else null."""
    return F.when(type_name(v, key) == "BOOLEAN", F.try_variant_get(v, _path(key), "boolean"))


def text(v: Column, key: str = "") -> Column:
    """Any scalar as text: strings as is, numbers as written, true/false; null, objects and arrays give null.

    Of a fraction's zeros at the end, the parser keeps none; one is put back after a whole number."""
    kind = type_name(v, key)
    is_container = kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID")
    value = F.try_variant_get(v, _path(key), "string")
    return F.when(kind.isNotNull() & ~is_container,
                  F.when(kind.rlike(WHOLE_FRACTION), F.concat(value, F.lit(".0"))).otherwise(value))


def integer_text(v: Column, key: str = "") -> Column:
    """An integer given as a JSON integer or as text of an optional minus sign and digits ('151' gives 151)."""
    t = text(v, key)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def array(v: Column, key: str = "") -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(v, _path(key), "array<variant>")


def array_size(v: Column, key: str = "") -> Column:
    """Element count of a JSON array; null when absent, null or not an array."""
    return F.array_size(array(v, key)).cast("int")


def as_json(v: Column) -> Column:
    """Compact JSON text of a variant."""
    return F.to_json(v)
