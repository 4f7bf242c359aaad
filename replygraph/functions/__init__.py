"""Column expressions shared by the sources and operators."""

from replygraph.functions.calendar import utc_day, utc_hour_start, utc_month
from replygraph.functions.tokens import id_token, line_tokens, parse_line_columns, unix_seconds_to_ts

__all__ = [
    "id_token",
    "line_tokens",
    "parse_line_columns",
    "unix_seconds_to_ts",
    "utc_day",
    "utc_hour_start",
    "utc_month",
]
