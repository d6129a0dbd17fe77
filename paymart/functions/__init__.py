"""Column expressions used across the jobs: time, text and money rules."""

from paymart.functions.money import exact_price, money_mean, money_total
from paymart.functions.ordering import first_by
from paymart.functions.timefns import (
    parse_event_time,
    utc_date,
    utc_hour,
    utc_hour_start,
)

__all__ = [
    "exact_price",
    "first_by",
    "money_mean",
    "money_total",
    "parse_event_time",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
]
