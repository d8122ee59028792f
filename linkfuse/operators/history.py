"""The history of golden records over change observations, by event time.

A domain's golden record changes only when one of its sources does.  For each such
instant the state of every source as of then is put together and fused, and equal
neighbours are merged into intervals.

What came before a row of the same domain is found in two steps: within the row's
hour, and from the last row of each earlier hour.  A domain that holds a large part of
all observations is thus spread over many tasks; only one row for each of its
hours is ever sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkfuse.operators.survivorship import resolve_entities
from linkfuse.operators.updates import SOURCES, VALUE_COLUMNS, recency, standing_record, valid_updates
from linkfuse.session import stored

GOLDEN_VALUES = ("category", "country", "region", "phone", "name", "score")
HOUR = 3_600_000_000


def with_previous(rows: DataFrame, columns: list[str], backwards: bool = False) -> DataFrame:
    """``rows`` with ``before_<c>``: the last non-null ``c`` of the same domain before the row's ``at``, or after it.

    ``at`` is in microseconds and occurs once in a domain.  ``rows`` is read twice.
    """
    order = -F.col("at") if backwards else F.col("at")
    rows = rows.withColumn("hour", F.floor(order / HOUR))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    last = lambda c, w: F.last(c, ignorenulls=True).over(earlier(w))
    hours = rows.groupBy("domain", "hour").agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns))
    by_hour = Window.partitionBy("domain").orderBy("hour")
    carried = hours.select("domain", "hour", *(last(c, by_hour).alias(f"carried_{c}") for c in columns))
    within = Window.partitionBy("domain", "hour").orderBy(order)
    found = rows.select("*", *(last(c, within).alias(f"own_{c}") for c in columns)).join(carried, ["domain", "hour"])
    return found.select(
        *(c for c in rows.columns if c != "hour"), *(F.coalesce(f"own_{c}", f"carried_{c}").alias(f"before_{c}") for c in columns)
    )


def source_changes(updates: DataFrame) -> DataFrame:
    """``domain, at, F, G, W``: what each source says from an instant on; null if it says nothing new then."""
    return latest_of_sources(updates, F.unix_micros("observed_at").alias("at"))


def latest_of_sources(updates: DataFrame, *keys: Column) -> DataFrame:
    """The latest observation of each source about a domain, deletes included; null if a source has none."""
    row = F.struct("action", *VALUE_COLUMNS)
    return valid_updates(updates).groupBy("domain", *keys).agg(
        *(F.max_by(row, F.when(F.col("source") == s, recency())).alias(s) for s in SOURCES)
    )


def golden_history(updates: DataFrame) -> DataFrame:
    """``domain, valid_from, valid_to`` and the golden values of each longest interval in which a record stands.

    ``valid_to`` is null for a record that still stands.  There is no row while every
    source has deleted the domain.  Arrival order and redelivered observations change nothing.
    """
    states = with_previous(stored(source_changes(updates), "source-changes"), list(SOURCES))
    entities = states.select(
        F.struct("domain", "at").alias("domain"), *(standing_record(s, F.coalesce(s, f"before_{s}")).alias(s.lower()) for s in SOURCES)
    )
    fused = resolve_entities(entities).select(
        "domain.domain", "domain.at", F.struct((F.col("sources") > 0).alias("stands"), *GOLDEN_VALUES).alias("record")
    )
    versions = with_previous(stored(fused, "fused-states"), ["record"])
    changed = versions.where(~F.col("record").eqNullSafe(F.col("before_record"))).select("domain", "at", "record", F.col("at").alias("start"))
    spans = with_previous(stored(changed, "versions"), ["start"], backwards=True)
    return spans.where("record.stands").select(
        "domain", F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("before_start").alias("valid_to"),
        *(F.col(f"record.{c}") for c in GOLDEN_VALUES),
    )
