"""Column expressions shared by the operators. All are Spark built-ins."""

from gensight.functions.values import decimal_value, whole_number, first_reading
from gensight.functions.ids import (
    embedded_number, text_before_last_two, stable_id, epoch_day, hour_floor_ts,
)
from gensight.functions.jsontext import is_json_object, has_string_field, row_json

__all__ = [
    "decimal_value", "whole_number", "first_reading",
    "embedded_number", "text_before_last_two", "stable_id", "epoch_day", "hour_floor_ts",
    "is_json_object", "has_string_field", "row_json",
]
