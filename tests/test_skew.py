"""Hot keys: one domain carrying a third of all rows, and the shape of the linking plan."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkfuse.operators.linkage import linked_entities
from linkfuse.operators.survivorship import golden_records, resolve_entities
from linkfuse.sources.feeds import PLACES, SOCIAL, WEBSITE


def table(spark, spec, rows):
    data = [tuple(r.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def hot_feeds(spark, n=60):
    # A third of the social pages and of the listings sit on one platform domain.
    social = [{"domain": "hot.example", "name": f"Shop {i}", "phone": f"555{i:04d}"} for i in range(n // 3)]
    social += [{"domain": f"c{i}.com", "name": f"Company {i}"} for i in range(2 * n // 3)]
    places = [{"domain": "hot.example", "name": f"Listing {i}"} for i in range(n // 3)]
    places += [{"domain": f"c{i}.com", "name": f"Company {i} Ltd"} for i in range(2 * n // 3)]
    website = [{"root_domain": "hot.example", "site_name": "Hot"}]
    website += [{"root_domain": f"c{i}.com", "legal_name": f"Company {i} Inc"} for i in range(n // 3)]
    return table(spark, SOCIAL, social), table(spark, PLACES, places), table(spark, WEBSITE, website)


def test_hot_domain_keeps_every_row(spark):
    n = 60
    ent = linked_entities(*hot_feeds(spark, n)).repartition(8)
    hot = ent.where(F.col("domain") == "hot.example")
    # Each hot social page links to the one hot website; every hot listing stands alone.
    assert hot.where(F.col("f").isNotNull() & F.col("w").isNotNull() & F.col("g").isNull()).count() == n // 3
    assert hot.where(F.col("g").isNotNull() & F.col("f").isNull() & F.col("w").isNull()).count() == n // 3
    assert ent.count() == n // 3 + n // 3 + 2 * n // 3
    golden = golden_records(resolve_entities(ent))
    assert golden.where(F.col("domain") == "hot.example").count() == 2 * (n // 3)
    names = {r["name"] for r in golden.where(F.col("domain") == "c1.com").collect()}
    # "company" is a stop word, so all three agree; G wins the tie on length.
    assert names == {"Company 1 Ltd"}


def test_linking_plan_has_no_window_or_full_outer_join(spark):
    plan = linked_entities(*hot_feeds(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "FullOuter" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
