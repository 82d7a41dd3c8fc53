"""JSON text tests and type checks on parsed VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict(text: Column | str) -> Column:
    """Parse text that is exactly one strict JSON value to VARIANT; null otherwise.

    The parser rejects NaN, Infinity and repeated keys but stops after the
    first value. The text is parsed inside an array, which must then hold
    exactly one element (the value), and inside an object, which rejects any
    trailing text the array form would ignore. A JSON ``null`` gives a
    VARIANT null, not SQL NULL.
    """
    t = _col(text)
    elements = as_array(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    single = F.coalesce(F.size(elements) == 1, F.lit(False))
    return F.when(single & in_object.isNotNull(), F.try_element_at(elements, F.lit(1)))


def is_strict_json(text: Column | str) -> Column:
    """True when the whole text is one strict JSON value."""
    return parse_strict(text).isNotNull()


def as_object(v: Column | str) -> Column:
    """The value as MAP<STRING, VARIANT> when it is a JSON object, else null."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def as_array(v: Column | str) -> Column:
    """The value as ARRAY<VARIANT> when it is a JSON array, else null."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def json_type(v: Column | str) -> Column:
    """Type name of a JSON value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(_col(v))


def type_is_number(type_name: Column) -> Column:
    return F.coalesce(type_name.rlike(_NUMERIC_TYPE), F.lit(False))


def type_is_string(type_name: Column) -> Column:
    return F.coalesce(type_name == "STRING", F.lit(False))


def variant_string(v: Column | str) -> Column:
    return F.try_variant_get(_col(v), "$", "string")


def variant_double(v: Column | str) -> Column:
    return F.try_variant_get(_col(v), "$", "double")


def ascii_json(text: Column | str) -> Column:
    """Escape every non-ASCII character of JSON text as \\uXXXX (surrogate pairs above U+FFFF)."""

    def escape(ch: Column) -> Column:
        cp = F.ascii(ch)
        high = F.floor((cp - 0x10000) / 1024) + 0xD800
        low = F.pmod(cp - 0x10000, F.lit(1024)) + 0xDC00
        return (
            F.when(cp < 128, ch)
            .when(cp <= 0xFFFF, F.format_string("\\u%04x", cp))
            .otherwise(F.format_string("\\u%04x\\u%04x", high.cast("int"), low.cast("int")))
        )

    return F.array_join(F.transform(F.split(_col(text), ""), escape), "")
