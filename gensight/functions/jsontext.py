"""JSON checks and encoding for feed payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is exactly one JSON object (surrounding white space allowed).

    Names may repeat within the object, as JSON allows.
    """
    t = _c(text)
    return is_json_value(t) & F.coalesce(t.rlike(r"^\s*\{"), F.lit(False))


def is_json_value(text: Column | str) -> Column:
    """True when ``text`` is exactly one JSON value of any kind and length.

    The text is set between the marks of a wrapping object, whose names are then
    listed: text that is broken, or goes on after its value, changes that list. Text that
    imitates the wrapping's end is no single element of an array.
    """
    names = F.json_object_keys(F.concat(F.lit('{"value":'), _c(text), F.lit(',"after the value":0}')))
    single = F.json_array_length(F.concat(F.lit("["), _c(text), F.lit("]"))) == 1
    return F.coalesce(single & (names == F.array(F.lit("value"), F.lit("after the value"))), F.lit(False))


def has_string_field(text: Column | str, field: str) -> Column:
    """True when the JSON object ``text`` has ``field`` as a non-empty JSON string.

    If the object repeats names, which a variant can't hold, the last ``field`` decides.
    """
    v = F.try_parse_json(_c(text))
    sub = F.try_variant_get(v, f"$.{field}", "variant")
    s = F.try_variant_get(v, f"$.{field}", "string")
    strict = (F.schema_of_variant(sub) == F.lit("STRING")) & (F.length(s) > 0)
    last = F.from_json(_c(text), f"`{field}` variant")[field]
    repeated = (F.schema_of_variant(last) == F.lit("STRING")) & (F.length(F.try_variant_get(last, "$", "string")) > 0)
    return F.coalesce(F.when(v.isNull(), repeated).otherwise(strict), F.lit(False))


def row_json(df: DataFrame, cols: list[str] | None = None) -> Column:
    """The row (or ``cols``) as one JSON object, in column order, null fields omitted."""
    names = cols or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in names]))
