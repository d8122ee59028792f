"""Reports without a fixed SQL answer: clusters, profiles and approximate summaries.

Each is checked against a brute-force computation in Python over the same rows.
"""

from __future__ import annotations

import collections
import math
import re

from pyspark.sql import functions as F

from conftest import data_root
from linkfuse.functions.keys import phone_key
from linkfuse.operators.clusters import connected_components
from linkfuse.plans import feeds, fusion
from linkfuse.sources.feeds import FEEDS


def brute_components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for n, k in pairs:
        by_key[k].append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_chain_and_hub(spark):
    # A chain a-b-c-d through distinct keys, a hub key shared by many nodes, and loners.
    pairs = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("c", "k3"), ("d", "k3")]
    pairs += [(f"h{i:02d}", "hub") for i in range(30)] + [("d", "hub")]
    nodes = sorted({n for n, _ in pairs} | {"x", "y"})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(pairs, "node string, key string"),
        "node",
        "key",
    )
    assert {r["node"]: (r["cluster"], r["size"]) for r in got.collect()} == brute_components(nodes, pairs)


def test_phone_link_clusters_match_brute_force(spark):
    data = str(data_root() / "sf0.01")
    golden = fusion.fuse_feeds(*fusion.load_feeds(spark, data)).select(
        "domain", phone_key("phone").alias("k")
    ).collect()
    nodes = sorted({r["domain"] for r in golden})
    pairs = [(r["domain"], r["k"]) for r in golden if len(r["k"]) >= 7]
    got = {r["domain"]: (r["cluster"], r["size"]) for r in fusion.phone_link_clusters(spark, data).collect()}
    assert got == brute_components(nodes, pairs)


NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


def test_profile_feeds_matches_python(spark):
    data = str(data_root() / "odd")
    got = {(r["source"], r["column_name"]): r for r in feeds.profile_feeds(spark, data).collect()}
    assert len(got) == 42
    for spec in FEEDS:
        rows = spark.read.parquet(f"{data}/{spec.table}.parquet").select(*spec.columns).collect()
        for c in spec.columns:
            values = [r[c] for r in rows if r[c] is not None]
            r = got[(spec.code, c)]
            assert (r["rows"], r["non_null"], r["distinct_values"]) == (len(rows), len(values), len(set(values)))
            enc = sorted(values, key=lambda v: v.encode("utf-8"))
            assert (r["min_value"], r["max_value"]) == ((enc[0], enc[-1]) if enc else (None, None))
            nums = [float(v) for v in values if NUMBER.fullmatch(v)]
            if nums:
                mean = sum(nums) / len(nums)
                assert math.isclose(r["mean"], mean, rel_tol=1e-9, abs_tol=1e-9)
                if len(nums) > 1:
                    sd = math.sqrt(sum((x - mean) ** 2 for x in nums) / (len(nums) - 1))
                    assert math.isclose(r["stddev"], sd, rel_tol=1e-6, abs_tol=1e-9)
                else:
                    assert r["stddev"] is None
            else:
                assert r["mean"] is None and r["stddev"] is None


def test_distinct_estimates_within_five_percent(spark):
    data = str(data_root() / "sf0.01")
    exact = {(r["source"], r["column_name"]): r["distinct_values"] for r in feeds.profile_feeds(spark, data).collect()}
    for r in feeds.profile_distinct_approx(spark, data).collect():
        e = exact[(r["source"], r["column_name"])]
        assert abs(r["distinct_estimate"] - e) <= 0.05 * e, (r, e)


def test_hot_domains_bounds(spark):
    data = str(data_root() / "odd")
    places = spark.read.parquet(f"{data}/place_listings.parquet").select("domain").collect()
    total = len(places)
    counts = collections.Counter(r["domain"] for r in places if r["domain"] is not None)
    got = {r["domain"]: r["share"] for r in feeds.hot_places_domains_approx(spark, data).collect()}
    for d, n in counts.items():
        if n / total >= 0.01:
            assert d in got
        if n / total < 0.005:
            assert d not in got
    for d, share in got.items():
        assert abs(share - counts[d] / total) <= 0.1 * counts[d] / total


def test_score_quantiles_within_one_percent_of_rank(spark):
    data = str(data_root() / "sf0.01")
    scores = collections.defaultdict(list)
    for r in fusion.fuse_feeds(*fusion.load_feeds(spark, data)).collect():
        scores[r["country"]].append(r["score"])
    for r in fusion.score_quantiles_approx(spark, data).collect():
        s = sorted(scores[r["country"]])
        n = len(s)
        assert r["companies"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * n)
            window = s[max(0, rank - 1 - tol): min(n, rank + tol)]
            assert got in window


def test_platform_domains_have_three_name_keys(spark):
    data = str(data_root() / "sf0.01")
    got = feeds.platform_domains(spark, data).collect()
    assert got and all(r["distinct_names"] >= 3 and r["rows"] >= r["distinct_names"] for r in got)
    assert "pagehost.example" in {r["domain"] for r in got}


def test_preview_rows_exist_in_table(spark):
    data = str(data_root() / "odd")
    table = collections.Counter(map(tuple, spark.read.parquet(f"{data}/place_listings.parquet").collect()))
    preview = collections.Counter(map(tuple, feeds.profile_preview(spark, data).collect()))
    assert sum(preview.values()) == 20
    assert all(table[row] >= n for row, n in preview.items())


def test_attribute_conflicts_and_provenance_agree_with_evidence(spark):
    data = str(data_root() / "sf0.01")
    conflicts = fusion.attribute_conflicts(spark, data).collect()
    assert all(r["defined"] >= 2 and len(r["candidates"]) == r["defined"] for r in conflicts)
    prov = fusion.attribute_provenance(spark, data)
    assert prov.where((F.col("rule") == "none") & F.col("source").isNotNull()).count() == 0
    assert prov.where((F.col("rule") != "none") & F.col("source").isNull()).count() == 0
    n_conflicts = prov.where(F.col("rule") == "conflict").count()
    assert n_conflicts == len(conflicts)
