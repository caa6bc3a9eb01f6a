"""Column rules: cleaning, formatting and derived flags."""

from feedwright.functions.codes import (
    cancelled_flag,
    channel_group,
    code_flag,
    line_amount,
    no_show_flag,
    price_text,
    walk_in_flag,
)
from feedwright.functions.text import (
    blank_if_null,
    collapse_whitespace,
    concat_strict,
    default_if_null,
    flag_text,
    full_name,
    lower_text,
    normalize_name,
    prefixed,
)
from feedwright.functions.times import (
    blank_sentinel_date,
    local_time_text,
    month_start,
    run_stamp,
    timestamp_string,
    timestamp_text,
    utc_date,
)

__all__ = [
    "blank_if_null",
    "blank_sentinel_date",
    "cancelled_flag",
    "channel_group",
    "code_flag",
    "collapse_whitespace",
    "concat_strict",
    "default_if_null",
    "flag_text",
    "full_name",
    "line_amount",
    "local_time_text",
    "lower_text",
    "month_start",
    "no_show_flag",
    "normalize_name",
    "prefixed",
    "price_text",
    "run_stamp",
    "timestamp_string",
    "timestamp_text",
    "utc_date",
    "walk_in_flag",
]
