"""One record per company among golden records, even if it has several domains or listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.functions.keys import name_key, phone_key
from linkfuse.sources.feeds import GOLDEN_COLUMNS


def merge_companies(golden: DataFrame, min_digits: int = 7) -> DataFrame:
    """Golden records of one company merged into its best one, with all its ``domains`` and number of ``records``.

    Records are one company if their names have the same words, at least one, and their
    phones the same digits, at least ``min_digits``; or if they are equal in every column.
    Both tests are equalities, so one grouping finds the companies; it aggregates before it
    shuffles, and a company's domains are its only list.
    """
    words, digits = name_key("name"), phone_key("phone")
    telling = F.exists(words, lambda w: w != "") & (F.length(digits) >= min_digits)
    ranked = F.struct((-F.col("score")).alias("order"), *GOLDEN_COLUMNS)
    company = F.when(telling, F.struct(words.alias("words"), digits.alias("digits"))).alias("company")
    record = F.when(~telling, F.struct(*GOLDEN_COLUMNS)).alias("record")
    merged = golden.select(company, record, ranked.alias("row")).groupBy("company", "record").agg(
        F.min("row").alias("best"),
        F.array_sort(F.collect_set("row.domain")).alias("domains"),
        F.count(F.lit(1)).alias("records"),
    )
    return merged.select(*(f"best.{c}" for c in GOLDEN_COLUMNS), "domains", "records")
