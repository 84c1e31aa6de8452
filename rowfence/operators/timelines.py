"""Event-time sliding window counts and sessionization that handle heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rowfence.functions.times import interval_sql, time_bucket

_TICK = timedelta(microseconds=1)


def trailing_counts(
    events: DataFrame, keys: Sequence[str], time_col: str, duration: timedelta
) -> DataFrame:
    """Count events in the trailing `duration` as `recent`, for each key and distinct timestamp.

    Both window bounds are inclusive. Time is split into buckets of `duration`, which are summed
    independently for each key. Each timestamp adds its count to its own bucket and the next, and
    subtracts it from the next once it leaves the window. The cost is linear even for dense bursts.
    """
    event_counts = events.groupBy(*keys, time_col).agg(expr("count(1) AS events"))
    deltas = event_counts.withColumn("own", time_bucket(time_col, duration)).selectExpr(
        *keys,
        f"""stack(3,
                own,     {time_col},                                  events,  true,
                own + 1, {time_col},                                  events,  false,
                own + 1, {time_col} + {interval_sql(duration + _TICK)}, -events, false
            ) AS (slot, moment, change, asked)""",
    )
    running_count = F.sum("change").over(
        Window.partitionBy(*keys, "slot").orderBy("moment")
    )
    window_counts = deltas.withColumn("recent", running_count).filter("asked")
    return window_counts.selectExpr(*keys, f"moment AS {time_col}", "recent")


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events to (session_start, session_end, events) per key and `gap`-sized bucket.

    Events in one bucket always share a session, and each key has at most one partial session per
    bucket. The output per key is therefore bounded by the time range rather than the event volume.
    """
    partial_sessions = events.groupBy(
        *keys, time_bucket(time_col, gap).alias("slot")
    ).agg(
        expr(f"min({time_col}) AS session_start"),
        expr(f"max({time_col}) AS session_end"),
        expr("count(1) AS events"),
    )
    return partial_sessions.drop("slot")


def assign_session_ids(
    partials: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a `session` ID shared by a key's partial sessions that overlap or are within `gap`."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = expr(
        f"count_if(session_start > busy_until + {interval_sql(gap)})"
    ).over(window)
    sessionized = partials.withColumn("busy_until", prev_max_end).withColumn(
        "session", session_id
    )
    return sessionized.drop("busy_until")
