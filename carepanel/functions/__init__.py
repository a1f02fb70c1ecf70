"""Column expressions shared by the operators."""

from carepanel.functions.time import (
    epoch, epoch_micros, floor_hour, from_epoch_micros, minutes_between, seconds_between,
    shift_hours, HOUR_US, MINUTE_US,
)
from carepanel.functions.values import (
    clean_double, discretize, log_offset, min_max, present_flag, equals_flag,
)

__all__ = [
    "epoch", "epoch_micros", "floor_hour", "from_epoch_micros", "minutes_between",
    "seconds_between", "shift_hours", "HOUR_US", "MINUTE_US", "clean_double", "discretize",
    "log_offset", "min_max", "present_flag", "equals_flag",
]
