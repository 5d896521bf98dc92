"""Column expressions shared by the operators; all are Spark built-ins."""

from haveli.functions.bands import (
    AGE_BUCKETS,
    DEMAND_BANDS,
    DEMAND_COLORS,
    FURNISHING_STATES,
    age_bucket,
    age_bucket_order,
    builder_tier,
    demand_band,
    demand_color,
    locality_class,
)
from haveli.functions.numeric import money_change, percent_change, share_percent, truncated_mean
from haveli.functions.text import (
    area_from_size,
    cut_at_carriage_return,
    first_digits,
    first_token_number,
    is_blank,
    size_parses,
    strip_literal_backslash_r,
)
from haveli.functions.time import seconds_between, utc_date, utc_month_start, utc_week_start

__all__ = [
    "AGE_BUCKETS",
    "DEMAND_BANDS",
    "DEMAND_COLORS",
    "FURNISHING_STATES",
    "age_bucket",
    "age_bucket_order",
    "area_from_size",
    "builder_tier",
    "cut_at_carriage_return",
    "demand_band",
    "demand_color",
    "first_digits",
    "first_token_number",
    "is_blank",
    "locality_class",
    "money_change",
    "percent_change",
    "seconds_between",
    "share_percent",
    "size_parses",
    "strip_literal_backslash_r",
    "truncated_mean",
    "utc_date",
    "utc_month_start",
    "utc_week_start",
]
