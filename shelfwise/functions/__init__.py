"""Column expressions shared by the operators.  All of them are built-in Spark
expressions, so they run inside whole-stage code generation on the JVM."""

from shelfwise.functions.columns import (
    DECIMAL_PATTERN,
    WHOLE_RATING_PATTERN,
    decimal_label,
    display_line,
    dot,
    isbn_normal_form,
    round_half_away,
    seeded_bucket,
    utc_date,
    utc_hour,
    whole_rating,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHOLE_RATING_PATTERN",
    "decimal_label",
    "display_line",
    "dot",
    "isbn_normal_form",
    "round_half_away",
    "seeded_bucket",
    "utc_date",
    "utc_hour",
    "whole_rating",
]
