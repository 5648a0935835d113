"""Column expressions shared by the operators: text decoding, field
splitting and joining, and the lenient order-date reading."""

from rillet.functions.dates import day_of, lenient_date, to_cutoff, utc_day
from rillet.functions.text import decode_text, join_fields, split_fields

__all__ = [
    "day_of",
    "decode_text",
    "join_fields",
    "lenient_date",
    "split_fields",
    "to_cutoff",
    "utc_day",
]
