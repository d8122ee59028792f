"""Golden-record history, split entities and listings on shared domains against plain Python.

The companies and observations are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from conftest import data_root
from linkfuse.operators.branches import link_listings
from linkfuse.operators.history import golden_history
from linkfuse.operators.linkage import RECORD_TYPE
from linkfuse.operators.splitting import split_entities
from linkfuse.operators.updates import apply_updates
from linkfuse.plans import fusion, updates
from linkfuse.streaming.updates_stream import UPDATES_SCHEMA
from plain_keys import category_keys, location_key, name_key, phone_key

VALUES = ("category", "country", "region", "phone", "name", "score")


def made_up_observations() -> list[tuple]:
    rng = random.Random(2)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(120):
        at = start + dt.timedelta(minutes=rng.choice([0, 1, 30, 59, 60, 61, 600, 5000]))
        deleted = rng.random() < 0.3
        values = [None] * 5 if deleted else [rng.choice([None, "", "Acme", "Acme Ltd", "Beta"]), rng.choice(["Bar", None]), rng.choice(["5", "6"]), "ca", "on"]
        domain = rng.choice(["a.com", "b.com", "c.com", "Not valid"])
        rows.append((i, rng.choice("FGW"), domain, "delete" if deleted else "upsert", at, at + dt.timedelta(hours=rng.randrange(99)), *values))
    return rows + rows[:15]


def test_history_equals_a_replay(spark):
    rows = made_up_observations()
    table = spark.createDataFrame(rows, UPDATES_SCHEMA)
    found = {(r["domain"], r["valid_from"]): (r["valid_to"], *(r[c] for c in VALUES)) for r in golden_history(table).collect()}
    instants = sorted({r[4] for r in rows})
    seen = None
    for at in instants:
        sofar = updates.fuse_state(apply_updates(table.where(F.col("observed_at") <= F.lit(at))))
        part = sofar.select("domain", F.lit(at).alias("at"), *VALUES)
        seen = part if seen is None else seen.unionByName(part)
    states: dict[str, dict] = {d: dict.fromkeys(instants) for d in ("a.com", "b.com", "c.com")}
    for row in seen.collect():
        states[row["domain"]][row["at"]] = tuple(row[c] for c in VALUES)
    expected = {}
    for domain, records in states.items():
        runs = [(record, next(own)[0]) for record, own in itertools.groupby(records.items(), key=lambda x: x[1])]
        for (record, start), (_, end) in itertools.pairwise([*runs, (None, None)]):
            if record:
                expected[domain, start] = (end, *record)
    assert found == expected
    assert golden_history(table.limit(0)).count() == 0


def test_standing_versions_are_the_current_records(spark):
    data = str(data_root() / "sf0.001")
    standing = updates.golden_record_history(spark, data).where("valid_to is null").select("domain", *VALUES)
    assert_same_rows(spark_rows(standing), spark_rows(updates.fuse_updated_companies(spark, data).select("domain", *VALUES)))


def plain_weight(a: dict, b: dict) -> int:
    keys = [
        [name_key(r["name"]), category_keys(r["category"]), phone_key(r["phone"]), location_key(r if r["country"] is not None and r["region"] is not None else None)]
        for r in (a, b)
    ]
    agree = lambda x, y: bool(x & y) if isinstance(x, set) else x == y
    return sum((1 if agree(x, y) else -1) for x, y in zip(*keys) if x and y)


def test_entities_split_into_the_best_parts(spark):
    rng = random.Random(4)
    fields = ("name", "category", "phone", "country", "region")
    pick = lambda: (rng.choice([None, "", "Acme", "ACME Ltd", "Beta"]), rng.choice([None, "Bar|Cafe", "cafe", "Shop"]), rng.choice([None, "5-5", "55", "6"]), rng.choice(["ca", "Ca ", "us", None]), "on")
    rows = [(f"d{i}", *(pick() if rng.random() < 0.8 else None for _ in range(3))) for i in range(400)]
    rows = [r for r in rows if any(r[1:])] + [("two.com", ("Acme", "Bar", "5", "ca", "on"), ("Acme", "Bar", "5", "ca", "on"), ("Zed", "Shop", "6", "us", "ny"))]
    table = spark.createDataFrame(rows, f"domain string, f {RECORD_TYPE}, g {RECORD_TYPE}, w {RECORD_TYPE}")
    found: dict[str, set] = {}
    for r in split_entities(table).collect():
        found.setdefault(r["domain"], set()).add(r["sources"])
        original = dict(zip("FGW", next(x for x in rows if x[0] == r["domain"])[1:]))
        assert all((tuple(r[s.lower()]) if r[s.lower()] else None) == (original[s] if s in r["sources"] else None) for s in "FGW")
    ways = [["FGW"], ["FG", "W"], ["FW", "G"], ["F", "GW"], ["F", "G", "W"]]
    for domain, *records in rows:
        present = {s: dict(zip(fields, r)) for s, r in zip("FGW", records) if r}
        totals = []
        for way in ways:
            parts = {"".join(s for s in part if s in present) for part in way} - {""}
            totals.append((-sum(plain_weight(present[a], present[b]) for part in parts for a, b in itertools.combinations(part, 2)), len(parts), len(totals), parts))
        assert found[domain] == min(totals)[3], domain
    assert found["two.com"] == {"FG", "W"}


def test_unsplit_entities_equal_the_fusion(spark):
    data = str(data_root() / "sf0.001")
    split, whole = fusion.fuse_split_entities(spark, data), fusion.fuse_companies(spark, data)
    rows, kept = set(map(tuple, whole.collect())), [tuple(r)[:7] for r in split.where("parts = 1").collect()]
    assert kept and set(kept) <= rows
    assert split.where("parts > 1").count() > 0


def test_listings_find_their_company(spark):
    rng = random.Random(6)
    names = [None, "", "Acme", "Acme Ltd", "ACME Bakery", "Bakery Acme North", "North", "Beta Bakery", "Ltd", "!!"]
    row = lambda: (rng.choice(["a.com", "b.com", "c.com"]), rng.choice(names), rng.choice([None, "", "1-2", "12", "34", "n/a"]))
    listings, social, sites = ([row() for _ in range(n)] for n in (200, 12, 12))
    schema = "domain string, name string, phone string"
    tables = [spark.createDataFrame(t, schema) for t in ([("z.com", "Acme", "12")] + listings, social, sites)]
    words = lambda name: set(name_key(name) or ()) - {""}
    expected = []
    for domain, name, phone in [("z.com", "Acme", "12")] + listings:
        company = (None, None)
        for source, rows in (("W", sites), ("F", social)):
            own = [n for d, n, p in rows if d == domain and ((words(n) and words(n) <= words(name)) or (phone_key(p) and phone_key(p) == phone_key(phone)))]
            if own:
                company = (source, min((n for n in own if n is not None), default=None))
        expected.append((domain, name, phone, *company))
    assert_same_rows(spark_rows(link_listings(*tables)), expected)
    assert link_listings(tables[0].limit(0), *tables[1:]).count() == 0
