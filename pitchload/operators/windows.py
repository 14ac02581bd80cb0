"""Day-level heart rate put on every wearable row of the same player and day.

Semantically these are whole-partition window aggregates over (player, date). They
are built as a grouped aggregate joined back instead of ``max().over(window)``: the
aggregate combines partially before its shuffle and the join-back is a shuffle join
that adaptive execution can split for a skewed player-day, whereas a window sends
every row of one player-day to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_KEYS = ["player_id", "session_date"]


def day_heart_rate(wearable: DataFrame) -> DataFrame:
    """Highest max_hr and mean of mean_hr per player and day over every stored row,
    excluded rows and unknown teams included."""
    return wearable.groupBy(*DAY_KEYS).agg(
        F.max("max_hr").alias("day_max_hr"),
        F.avg("mean_hr").alias("day_mean_hr"),
    )


def daily_peak_hr(df: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Add day_max_hr: the highest max_hr of the player's day in ``feed`` (default: ``df``
    itself). NULL player or date keys never match, so they get NULL."""
    day = day_heart_rate(df if feed is None else feed).select(*DAY_KEYS, "day_max_hr")
    return df.join(day, on=DAY_KEYS, how="left")


def daily_mean_hr(df: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Add day_mean_hr: the mean of the day's period mean heart rates in ``feed``."""
    day = day_heart_rate(df if feed is None else feed).select(*DAY_KEYS, "day_mean_hr")
    return df.join(day, on=DAY_KEYS, how="left")
