"""Column expressions built only from Spark's built-in functions."""

from aerolens.functions.geo import bounding_box, box_text
from aerolens.functions.numeric import nan_to_null, rounded_mean
from aerolens.functions.text import fold_name, strip_space
from aerolens.functions.timestamps import parse_local_timestamp, period_end_of_day

__all__ = [
    "bounding_box", "box_text", "nan_to_null", "rounded_mean", "fold_name",
    "strip_space", "parse_local_timestamp", "period_end_of_day",
]
