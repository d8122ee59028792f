"""Delivery comparison, key repair and typed profiles, checked against plain-Python versions."""

from __future__ import annotations

import collections
import math
import re
import string

import pytest

from compare import TABLES, assert_same_rows, duckdb_over, spark_rows
from conftest import data_root
from linkfuse.functions.keys import DOMAIN_PATTERN
from linkfuse.operators.profile import profile_table, profile_typed_columns
from linkfuse.plans import deliveries, feeds, fusion, key_repair
from linkfuse.sources.feeds import FEEDS, read_feed_table
from plain_keys import jtrim, name_key, phone_key

SCALES = ["sf0.001", "odd"]


def rows_of(spark, scale, table):
    return [r.asDict() for r in spark.read.parquet(str(data_root() / scale / f"{table}.parquet")).collect()]


def is_valid(domain):
    return domain is not None and re.fullmatch(DOMAIN_PATTERN, domain, re.ASCII) is not None


def golden(domain, sources, name, score=10):
    return (domain, "", "", "", "", name, score, sources)


def test_golden_changes(spark):
    columns = "domain string, category string, country string, region string, phone string, name string, score int, sources string"
    same = golden("same.com", "F", "Same")
    earlier = [same, same, same, golden("gone.com", "G", "Gone"), golden("new-name.com", "FG", "Old"), golden("moved.com", "F", "Moved")]
    later = [same, golden("new-name.com", "FG", "New"), golden("moved.com", "FW", "Moved"), golden("late.com", "W", "Late")]
    one, two = (spark.createDataFrame(rows, columns) for rows in (earlier, later))

    def found(a, b):
        return sorted((r["change"], r["run"], r["domain"], r["sources"], r["name"]) for r in deliveries.compare_golden(a, b).collect())

    expected = [
        ("added", "later", "late.com", "W", "Late"), ("added", "later", "moved.com", "FW", "Moved"),
        ("changed", "earlier", "new-name.com", "FG", "Old"), ("changed", "later", "new-name.com", "FG", "New"),
        ("removed", "earlier", "gone.com", "G", "Gone"), ("removed", "earlier", "moved.com", "F", "Moved"),
        ("removed", "earlier", "same.com", "F", "Same"), ("removed", "earlier", "same.com", "F", "Same"),
    ]
    assert found(one, two) == expected
    swap = {"added": "removed", "removed": "added", "changed": "changed", "earlier": "later", "later": "earlier"}
    assert found(two, one) == sorted((swap[c], swap[r], *rest) for c, r, *rest in expected)
    assert found(one, one) == []
    assert found(one.limit(0), one.limit(0)) == []


def test_golden_changes_turn_one_run_into_the_next(spark):
    data = str(data_root() / "odd")
    changes = deliveries.golden_record_changes(spark, data).collect()
    earlier = collections.Counter(map(tuple, fusion.fuse_companies(spark, data).collect()))
    feeds_after = [read_feed_table(spark, f"{data}/next_{spec.table}.parquet", spec) for spec in FEEDS]
    later = collections.Counter(map(tuple, fusion.fuse_feeds(*feeds_after).collect()))
    columns = ("domain", "category", "country", "region", "phone", "name", "score")
    for run in ("earlier", "later"):
        rows = collections.Counter(tuple(r[c] for c in columns) for r in changes if r["run"] == run)
        assert not rows - (earlier if run == "earlier" else later)
        (earlier if run == "earlier" else later).subtract(rows)
    assert +earlier == +later


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_drift(spark, scale):
    expected = []
    for spec in FEEDS:
        before, after = (rows_of(spark, scale, prefix + spec.table) for prefix in ("", "next_"))
        single = []
        for rows in (before, after):
            counts = collections.Counter(r[spec.key] for r in rows)
            single.append({r[spec.key]: r for r in rows if is_valid(r[spec.key]) and counts[r[spec.key]] == 1})
        both = single[0].keys() & single[1].keys()
        for c in spec.columns:
            filled = [sum(bool(r[c]) for r in rows) for rows in (before, after)]
            changed = sum(single[0][k][c] != single[1][k][c] for k in both)
            expected.append((spec.code, c, len(before), len(after), *filled, len(both), changed))
    assert_same_rows(spark_rows(deliveries.feed_delivery_drift(spark, str(data_root() / scale))), expected)


def test_delivery_drift_of_empty_tables(spark):
    spec = FEEDS[0]
    empty = spark.createDataFrame([], spec.schema)
    rows = deliveries.delivery_drift(empty, empty, spec).collect()
    assert sorted(r["column_name"] for r in rows) == sorted(spec.columns)
    assert {tuple(r)[1:] for r in rows} == {(0,) * 6}


def repaired(raw):
    value = jtrim(raw).translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    for scheme in ("http://", "https://"):
        if value.startswith(scheme):
            value = value[len(scheme):]
            break
    value = re.split("[/?#:]", value)[0].removeprefix("www.").removesuffix(".")
    return value if is_valid(value) else None


@pytest.mark.parametrize("scale", SCALES)
def test_repair_link_keys(spark, scale):
    raw = {spec.code: [r[spec.key] for r in rows_of(spark, scale, spec.table)] for spec in FEEDS}
    known = {code: set(filter(is_valid, keys)) for code, keys in raw.items()}
    expected = []
    for code, keys in raw.items():
        for key, n in collections.Counter(k for k in keys if k is not None and not is_valid(k)).items():
            new = repaired(key)
            expected.append((code, key, n, new, tuple(c for c in "FGW" if new in known[c])))
    assert_same_rows(spark_rows(key_repair.repair_link_keys(spark, str(data_root() / scale))), expected)


@pytest.mark.parametrize("raw,expected", [
    (" HTTPS://www.Acme.com:80/shop?x=1 ", "acme.com"), ("http://http://a.com", "http"), ("www.www.a.com.", "www.a.com"),
    ("a.com..", None), ("münchen.de", None), ("a.com\n/x\ny", None), ("a.com/x\ny", "a.com"), ("", None),
])
def test_repaired_domain(spark, raw, expected):
    row = spark.createDataFrame([(raw,)], "raw string").select(key_repair.repaired_domain("raw")).first()
    assert row[0] == expected == repaired(raw)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_link_rows_without_domain(spark, scale):
    rows = []
    for spec in FEEDS:
        for r in rows_of(spark, scale, spec.table):
            name = (r["legal_name"] or r["site_name"]) if spec.code == "W" else r["name"]
            rows.append((spec.code, r[spec.key], name, r["phone"]))
    listings = collections.Counter(d for s, d, *_ in rows if s == "G")
    anchors = collections.defaultdict(set)
    for source, domain, name, phone in rows:
        if is_valid(domain) and not (source == "G" and listings[domain] > 1) and name_key(name) and phone_key(phone):
            anchors[name_key(name), phone_key(phone)].add((source, domain))
    expected = []
    for source, domain, name, phone in rows:
        if not is_valid(domain):
            found = sorted({d for s, d in anchors.get((name_key(name), phone_key(phone)), ()) if s != source})
            expected.append((source, domain, name, phone, tuple(found), found[0] if len(found) == 1 else None))
    assert any(e[-1] for e in expected)
    assert_same_rows(spark_rows(key_repair.link_rows_without_domain(spark, str(data_root() / scale))), expected)


def test_typed_profile_of_small_tables(spark):
    nan = float("nan")
    rows = [(1, 0.0, [0.5, None], " 2e0 "), (2, -0.0, [0.5, None], "x"), (None, nan, [0.5], "10"), (2, nan, None, None)]
    columns = "`a.b` long, d double, v array<double>, t string"
    found = {r["column_name"]: tuple(r)[1:] for r in profile_typed_columns(spark.createDataFrame(rows, columns)).collect()}
    assert found["a.b"] == (4, 3, 2, 5 / 3, pytest.approx(0.57735027), 1.0, 2.0, None, None)
    assert found["d"][:3] == (4, 4, 2) and found["d"][5] == 0.0 and all(math.isnan(found["d"][i]) for i in (3, 4, 6))
    assert found["v"] == (4, 3, 2, *[None] * 6)
    assert found["t"] == (4, 3, 3, 6.0, pytest.approx(5.65685425), None, None, " 2e0 ", "x")
    empty = profile_typed_columns(spark.createDataFrame([], columns)).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, 0, *[None] * 6)] * 4


def test_typed_profile_sorts_no_cells(spark, capsys):
    profile_typed_columns(spark.range(9).selectExpr("id", "string(id) AS t", "array(id) AS v", "double(id) AS d")).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort [" not in plan


@pytest.mark.parametrize("scale", SCALES)
def test_typed_profile_counts_match_sql(spark, scale):
    con = duckdb_over(str(data_root() / scale))
    found = {(r["table_name"], r["column_name"]): r for r in feeds.profile_any_table(spark, str(data_root() / scale)).collect()}
    for (table, column), row in found.items():
        source = table if table in TABLES else f"read_parquet('{data_root() / scale / table}.parquet')"
        expected = con.execute(f'SELECT count(*), count("{column}"), count(DISTINCT "{column}") FROM {source}').fetchone()
        assert (row["rows"], row["non_null"], row["distinct_values"]) == expected, (table, column)


@pytest.mark.parametrize("rows", [None, 0])
def test_profile_table_takes_any_types(spark, rows):
    customer = spark.read.parquet(str(data_root() / "sf0.001" / "customer.parquet"))
    customer = customer if rows is None else customer.limit(rows)
    found = profile_table(customer)
    data = customer.toPandas()
    assert found["count"].first()[0] == len(data)
    distinct = found["distinct"].first().asDict()
    assert distinct == {f"unq({c})": data[c].nunique() for c in data.columns}
    assert {r["summary"] for r in found["describe"].collect()} == {"count", "mean", "stddev", "min", "max"}
    assert found["preview"].count() == min(20, len(data))
