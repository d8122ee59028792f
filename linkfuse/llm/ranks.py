"""The largest values of a column, found without sorting it or sending candidates to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column of doubles without nulls, for ``k`` from 1 to the row count.

    Counts values in equal steps between two bounds and narrows the bounds to
    the step that holds the answer, until few values or one are left there.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = (high - low) / 1024
        place = F.least(F.floor((value - low) / step), F.lit(1023)) if step > 0 else F.lit(0)
        inside = rows.where(value.between(low, high))
        bins = inside.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        if row["n"] <= 1000:
            values = [r[0] for r in rows.where(value.between(low, high)).select(value).collect()]
            return sorted(values, reverse=True)[k - 1]
    return low


def largest(rows: DataFrame, column: str, k: int) -> DataFrame:
    """The rows with the ``k`` largest values; fewer where more rows tie for the last places, as none of those is in.

    Reads ``rows`` several times, so they should be stored.
    """
    if rows.count() <= k:
        return rows
    return rows.where(F.col(column) > kth_largest(rows, column, k + 1))
