"""Parsing raw-file object keys such as
``raw/yellow-trip-data/year=2024/month=01/yellow_tripdata_2024-01.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file month inside an object key: four year digits, then two month digits.
KEY_MONTH_PATTERN = r"year=(\d{4})/month=(\d{2})"


def decode_object_key(key: Column) -> Column:
    """Replace every URL-encoded ``=`` (``%3D``) with ``=``; nothing else is decoded.

    Full URL decoding would also turn ``+`` into a space, which changes keys
    that legitimately contain ``+``.
    """
    return F.replace(key, F.lit("%3D"), F.lit("="))


def _month_part(key: Column, group: int) -> Column:
    return F.nullif(F.regexp_extract(key, KEY_MONTH_PATTERN, group), F.lit(""))


def key_year(key: Column) -> Column:
    """Year digits of the first ``year=dddd/month=dd`` in the key, else null."""
    return _month_part(key, 1)


def key_month(key: Column) -> Column:
    """Month digits of the first ``year=dddd/month=dd`` in the key, else null."""
    return _month_part(key, 2)


def key_segment(key: Column, position: int) -> Column:
    """The 1-based ``/``-separated segment of the key, null when absent."""
    parts = F.split(key, "/")
    return F.when(F.size(parts) >= position, F.element_at(parts, position))


def key_file_name(key: Column) -> Column:
    """Text after the last ``/`` (empty for a folder marker)."""
    return F.substring_index(key, "/", -1)
