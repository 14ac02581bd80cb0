"""Times of day written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'H:mm' or 'HH:mm', with or without seconds.
_TIME_OF_DAY = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def at_time_of_day(date: Column, clock: Column) -> Column:
    """The moment on a date that a clock text names; '9:15' is '09:15:00', and NULL if the text
    is no time of day."""
    part = lambda k: F.coalesce(F.try_element_at(F.split(clock, ":"), F.lit(k)), F.lit("0")).try_cast("int")
    time = F.make_dt_interval(F.lit(0), part(1), part(2), part(3))
    return F.when(clock.rlike(_TIME_OF_DAY), date.cast("timestamp_ntz") + time)
