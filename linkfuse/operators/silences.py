"""When a source of the change feed fell silent, from its first and last arrival in each hour.

Two arrivals over an hour apart never share an hour of the clock, so these two times per
hour show every silence, however many observations came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfuse.operators.updates import hour_start


def hourly_activity(updates: DataFrame) -> DataFrame:
    """``source, hour, first, last``: the first and last ``received_at`` of each source and hour."""
    received = F.col("received_at")
    return updates.groupBy("source", hour_start(received).alias("hour")).agg(F.min(received).alias("first"), F.max(received).alias("last"))


def silences(activity: DataFrame) -> DataFrame:
    """``source, last_received, alarm_at, resumed_at`` of each silence of more than an hour.

    ``activity`` may hold several rows for an hour.  ``resumed_at`` is null for a silence
    that still lasts at the latest arrival of any source.
    """
    hours = activity.groupBy("source", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    resumed = F.lead("first").over(Window.partitionBy("source").orderBy("hour"))
    alarm = F.col("last") + F.expr("INTERVAL 1 HOUR")
    spans = hours.select("source", F.col("last").alias("last_received"), alarm.alias("alarm_at"), resumed.alias("resumed_at"))
    end = activity.select(F.max("last")).scalar()
    return spans.where(F.coalesce("resumed_at", end) > F.col("alarm_at"))
