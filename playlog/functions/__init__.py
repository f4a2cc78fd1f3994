"""Column expressions: time conversions, raw-line parsing and text rendering."""
from .time import (
    epoch_millis,
    epoch_seconds,
    epoch_ticks,
    floor_div,
    from_epoch_millis,
    ticks_per_second,
    tuple_time_text,
    utc_day,
    utc_month,
    utc_text,
)

__all__ = [
    "epoch_millis",
    "epoch_seconds",
    "epoch_ticks",
    "floor_div",
    "from_epoch_millis",
    "ticks_per_second",
    "tuple_time_text",
    "utc_day",
    "utc_month",
    "utc_text",
]
