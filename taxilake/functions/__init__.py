"""Column expressions shared by the operators."""

from taxilake.functions.exact import hundredths, rounded_ratio
from taxilake.functions.keys import (
    KEY_MONTH_PATTERN,
    decode_object_key,
    key_file_name,
    key_month,
    key_segment,
    key_year,
)
from taxilake.functions.time import duration_minutes, duration_seconds, in_file_period

__all__ = [
    "KEY_MONTH_PATTERN",
    "decode_object_key",
    "duration_minutes",
    "duration_seconds",
    "hundredths",
    "in_file_period",
    "key_file_name",
    "key_month",
    "key_segment",
    "key_year",
    "rounded_ratio",
]
