"""Column expressions shared by the models: flags, rounded ratios, keys and time arithmetic."""

from emporium.functions.expressions import (
    date_key,
    days_between,
    flag,
    haversine_km,
    hours_between,
    mean,
    month_start,
    normalize_text_key,
    packed_id,
    pad_zip,
    ratio,
    ratio_or_zero,
    score_to_int,
    seconds_between,
    surrogate_key,
    unpacked_id,
)

__all__ = [
    "date_key", "days_between", "flag", "haversine_km", "hours_between", "mean", "month_start",
    "normalize_text_key", "packed_id", "pad_zip", "ratio", "ratio_or_zero", "score_to_int", "seconds_between",
    "surrogate_key", "unpacked_id",
]
