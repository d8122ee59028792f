"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: the amount of text it should have in the
mixture over the amount it has.  A document appears as often as a Poisson
variable with that mean, found by inverting the distribution at a uniform
number that follows from the document's id.  So each source reaches its weight
in expectation, copies are spread over all documents alike, and a run can be
repeated.  The copies are then dealt out at random over all partitions and
ordered at random in each.

A null source is a source of its own.  A null or empty text counts as one
character, so that a source of such documents has a rate too.  Rows that repeat
an id and text repeat alike.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.session import stored

#: Without target weights, a source's weight is its share of the text to this power.
SMOOTHING = 0.5


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """``first`` and the distribution function from there on, as far as doubles tell it from 0 and 1.

    The variable is ``first`` plus the number of steps at or below a uniform number.
    """
    if not rate > 0:
        return 0, []
    reach = 9 * np.sqrt(rate) + 40
    counts = np.arange(max(0, int(rate - reach)), int(rate + reach) + 1)
    logs = np.log(np.arange(1, counts[-1] + 1))
    factorials = np.concatenate([[0.0], np.cumsum(logs)])[counts]
    steps = np.cumsum(np.exp(counts * np.log(rate) - rate - factorials))
    return int(counts[0]), steps[steps < 1 - 1e-15].tolist()


def source_rates(
    docs: DataFrame, source_column: str, text_column: str, weights: Mapping[str, float] | None = None,
    smoothing: float = SMOOTHING, size: float = 1.0,
) -> DataFrame:
    """``source, amount, rate`` of every source.

    ``weights`` are the sources' target weights, in any unit; a source that it
    lacks has weight zero.  ``size`` is the mixture's length over the corpus's.
    """
    amount = F.greatest(F.length(text_column), F.lit(1))
    amounts = docs.select(F.col(source_column).alias("source"), F.coalesce(amount, F.lit(1)).alias("amount"))
    amounts = stored(amounts.groupBy("source").agg(F.sum("amount").alias("amount")), "amounts")
    if weights is None:
        weighted = amounts.withColumn("weight", F.pow("amount", F.lit(smoothing)))
    else:
        wanted = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
        weighted = amounts.withColumn("weight", F.coalesce(wanted[F.coalesce("source", F.lit(""))], F.lit(0.0)))
    text, weight = weighted.agg(F.sum("amount"), F.sum("weight")).first()
    rate = size * (text or 0) / (weight or 1) * F.col("weight") / F.col("amount")
    return weighted.select("source", "amount", rate.alias("rate"))


def replicate(
    docs: DataFrame, id_column: str, source_column: str, text_column: str,
    weights: Mapping[str, float] | None = None, smoothing: float = SMOOTHING, size: float = 1.0, seed: int = 9,
) -> DataFrame:
    """The mixture: rows of ``docs``, each as often as drawn, in random order."""

    def invert(frames):
        for frame in frames:
            first, steps = zip(*map(poisson_steps, frame["rate"])) if len(frame) else ((), ())
            yield pd.DataFrame({"from_source": frame["source"], "first": first, "steps": steps})

    rates = source_rates(docs, source_column, text_column, weights, smoothing, size)
    kind = docs.schema[source_column].dataType.simpleString()
    steps = stored(rates.mapInPandas(invert, f"from_source {kind}, first long, steps array<double>"), "rates")
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), F.col(source_column).alias("source"))
    uniform = (F.shiftrightunsigned("key", 11) + 0.5) / F.lit(2.0**53)
    below = F.size(F.filter("steps", lambda s: s <= F.col("uniform")))
    drawn = (
        rows.withColumn("uniform", uniform)
        .join(steps, F.col("source").eqNullSafe(F.col("from_source")))
        .select("row", "key", (F.col("first") + below).alias("copies"))
        .where("copies > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    )
    place = F.xxhash64("key", "copy")
    return drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*")
