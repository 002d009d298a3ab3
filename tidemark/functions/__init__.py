"""Column-level functions: each takes and returns a Spark Column.

All are built from JVM-side expressions, so they stay inside whole-stage
code generation and serve batch and streaming plans alike.
"""

from tidemark.functions.keys import random_key, surrogate_key
from tidemark.functions.numbers import lenient_double, lenient_float
from tidemark.functions.text import (
    blank_to_null,
    collapse_quotes,
    drop_suffix,
    fold_case_accents,
    missing_to_null,
    repair_line,
    strip_whitespace,
    swap_delimiter,
    trim_field_quotes,
    unwrap_line,
)
from tidemark.functions.times import parse_event_time

__all__ = [
    "blank_to_null", "collapse_quotes", "drop_suffix", "fold_case_accents", "lenient_double",
    "lenient_float", "missing_to_null", "parse_event_time", "random_key", "repair_line", "strip_whitespace",
    "surrogate_key", "swap_delimiter", "trim_field_quotes", "unwrap_line",
]
