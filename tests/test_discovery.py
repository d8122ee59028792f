"""Similar names, learnt links, source reliability, dependencies, stored profiles and alignment against plain Python.

Companies, names and observations that a test builds are made up.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from linkfuse.operators import dependencies
from linkfuse.operators.category_alignment import align_labels
from linkfuse.operators.companies import merge_companies
from linkfuse.operators.linkage import linked_entities
from linkfuse.operators.reliability import source_reliability
from linkfuse.operators.silences import hourly_activity, silences
from linkfuse.operators.similar_names import similar_names
from linkfuse.operators.stored_profiles import merged_profiles, store_profile
from linkfuse.operators.survivorship import resolve_entities
from linkfuse.plans import discovery, fusion
from linkfuse.sources.feeds import GOLDEN_COLUMNS
from linkfuse.streaming import updates_stream
from plain_keys import category_keys, location_key, name_key, phone_key


@pytest.fixture(scope="module")
def tables(spark) -> str:
    return str(data_root() / "sf0.001")


def words_of(name: str) -> frozenset[str]:
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in name)
    return frozenset(w.lower() for w in kept.split())


def similar_pairs(names: set[str], threshold: float) -> dict:
    sets = {words_of(n) for n in names} - {frozenset()}
    found_in = collections.Counter(w for s in sets for w in s)

    def weight(words):
        return math.fsum(math.log(len(sets) / found_in[w]) for w in words)

    pairs = {}
    for a, b in itertools.combinations(sets, 2):
        if weight(a & b) >= threshold * weight(a | b) - 1e-9:
            pairs[tuple(sorted(" ".join(sorted(s)) for s in (a, b)))] = weight(a & b) / weight(a | b)
    return pairs


def assert_similar(found, names: set[str], threshold: float) -> None:
    rows = {(r["words_a"], r["words_b"]): r for r in found.collect()}
    assert found.count() == len(rows)
    expected = similar_pairs(names, threshold)
    assert {k: r["similarity"] for k, r in rows.items()} == pytest.approx(expected)
    for (a, b), row in rows.items():
        for words, spelled in ((a, row["names_a"]), (b, row["names_b"])):
            assert spelled == sorted(n for n in names if " ".join(sorted(words_of(n))) == words)


def test_similar_names_equal_all_pairs(spark, tables):
    names = {r["name"] for feed in fusion.load_feeds(spark, tables)[:2] for r in feed.select("name").collect()} - {None}
    assert_similar(similar_names(spark.createDataFrame([(n,) for n in names], "name string")), names, 0.7)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_names_of_few_words(spark, threshold):
    rng = random.Random(4)
    vocabulary = ["Bäckerei", "会社", "Ltd", "ltd", "S.A.", "Nord", "Süd", "x1", "x2", "x3"]
    names = {rng.choice([" ", " & ", "-"]).join(rng.choices(vocabulary, k=rng.randint(1, 6))) for _ in range(150)} | {"", "!?"}
    rows = [(n,) for n in [*names, *names, None]]
    assert_similar(similar_names(spark.createDataFrame(rows, "name string"), threshold), names, threshold)


def test_names_without_a_partner(spark):
    for rows in ([], [("",)], [("One",)], [("One",), ("one!",)]):
        assert similar_names(spark.createDataFrame(rows, "name string")).count() == 0


def keys_of(name, category, phone, country, region) -> tuple:
    place = None if country is None or region is None else {"country": country}
    return name_key(name), category_keys(category) or None, phone_key(phone), location_key(place)


def agreement(a: tuple, b: tuple) -> tuple:
    shown = []
    for x, y in zip(a, b):
        both = x is not None and y is not None
        shown.append(None if not both else bool(x & y) if isinstance(x, set) else x == y)
    return tuple(shown)


def test_learned_links_equal_all_pairs(spark, tables):
    social, places, _ = fusion.load_feeds(spark, tables)
    f = [(r["zip_code"], r, keys_of(*(r[c] for c in ("name", "categories", "phone", "country_name", "region_name")))) for r in social.collect()]
    g = [(r["zip_code"], r, keys_of(*(r[c] for c in ("name", "category", "phone", "country_name", "region_name")))) for r in places.collect()]
    pairs = [(a, b, agreement(ka, kb)) for (za, a, ka), (zb, b, kb) in itertools.product(f, g) if za and za == zb]
    share, m, u = 0.5, [0.9] * 4, [0.1] * 4

    def chance(shown):
        yes, no = share, 1 - share
        for i, agrees in enumerate(shown):
            if agrees is not None:
                yes, no = yes * (m[i] if agrees else 1 - m[i]), no * (u[i] if agrees else 1 - u[i])
        return yes / (yes + no)

    for _ in range(100):
        q = [chance(shown) for _, _, shown in pairs]
        share = (1 + sum(q)) / (2 + len(pairs))
        m, u = (
            [
                (1 + sum(w for w, (_, _, s) in zip(weights, pairs) if s[i])) / (2 + sum(w for w, (_, _, s) in zip(weights, pairs) if s[i] is not None))
                for i in range(4)
            ]
            for weights in (q, [1 - x for x in q])
        )
    expected = [(a["domain"], b["domain"], a["name"], b["name"], round(chance(s), 9)) for a, b, s in pairs if chance(s) >= 0.5]
    found = [(*r[:4], round(r[4], 9)) for r in discovery.learned_record_links(spark, tables).collect()]
    assert expected and collections.Counter(found) == collections.Counter(expected)


def test_source_reliability_equals_a_replay_by_entity(spark, tables):
    entities = linked_entities(*fusion.load_feeds(spark, tables)).collect()
    found = {(r["source"], r["attribute"]): (r["claims"], r["reliability"]) for r in discovery.source_reliability(spark, tables).collect()}
    assert len(found) == 12
    for i, attribute in enumerate(("name", "category", "phone", "location")):
        claims = []
        for e in entities:
            own = {s: keys_of(*e[s.lower()])[i] for s in "FGW" if e[s.lower()] is not None}
            own = {s: k if isinstance(k, set) else {k} for s, k in own.items() if k is not None}
            if len(own) >= 2:
                claims.append(own)
        rated = dict.fromkeys("FGW", 1.0)
        for _ in range(100):
            support = collections.defaultdict(list)
            for own in claims:
                for s, keys in own.items():
                    support[s].append(sum(rated[o] for o, k in own.items() if k & keys) / sum(rated[o] for o in own))
            rated = {s: sum(v) / len(v) for s, v in support.items()}
        for s in "FGW":
            assert found[s, attribute] == (sum(s in own for own in claims), pytest.approx(rated.get(s)))


def test_overruled_sources(spark):
    """W and F agree on many phones, so that G, which a conflict is settled for, is less reliable."""
    record = "struct<name:string,category:string,phone:string,country:string,region:string>"

    def phone(digits):
        return (None, None, digits, None, None)

    rows = [(f"{i}.com", phone("1"), phone("2"), phone("1")) for i in range(9)] + [("x.com", phone("1"), phone("2"), None), ("y.com", None, phone("7"), None)]
    entities = spark.createDataFrame(rows, f"domain string, f {record}, g {record}, w {record}")
    found = {(r["source"], r["attribute"]): r for r in source_reliability(resolve_entities(entities)).collect()}
    assert found["G", "phone"]["overruled"] == 1 and found["G", "phone"]["claims"] == 10
    assert found["F", "phone"]["reliability"] > found["G", "phone"]["reliability"]
    assert found["F", "name"]["reliability"] is None and found["F", "name"]["claims"] == 0


def minimal_sets(rows: set[tuple], names: list[str], share: float) -> set[tuple]:
    found = set()
    for target in [*range(len(names)), None]:
        considered = [r for r in rows if target is None or r[target]]
        own: list[set] = []
        others = [i for i in range(len(names)) if i != target]
        for size in range(len(others) + 1):
            for columns in itertools.combinations(others, size):
                groups = collections.defaultdict(collections.Counter)
                for r in considered:
                    groups[tuple(r[c] for c in columns)][r if target is None else r[target]] += 1
                left_out = len(considered) - sum(max(g.values()) for g in groups.values())
                if considered and left_out <= share * len(considered) and not any(s <= set(columns) for s in own):
                    own.append(set(columns))
                    found.add((",".join(sorted(names[c] for c in columns)), "*" if target is None else names[target], len(considered), left_out))
    return found


@pytest.mark.parametrize("share", [0.0, 0.05, 0.3])
def test_dependencies_equal_brute_force(spark, share):
    rng = random.Random(5)
    names = ["id", "town", "land.code", "note", "kind"]
    rows = []
    for i in range(80):
        town = rng.choice(["Ulm", "Bonn", "Lyon", None, ""])
        land = {"Ulm": "de", "Bonn": "de", "Lyon": "fr"}.get(town, rng.choice(["", None, "de"])) if rng.random() > 0.04 else "xx"
        rows.append((str(i // 2 if rng.random() < 0.1 else i), town, land, rng.choice([None, ""]), "k" if rng.random() < 0.97 else "j"))
    df = spark.createDataFrame(rows + rows[:20], ", ".join(f"`{n}` string" for n in names))
    found = dependencies.column_dependencies(df, share).collect()
    assert {tuple(r) for r in found} == minimal_sets(set(rows), names, share) and len(found) == len({tuple(r)[:2] for r in found})


def test_dependencies_count_few_groups_across_ranges(spark, monkeypatch):
    """Sets are ruled out by one count a range, and the others shuffle a small part of the rows."""
    rng = random.Random(8)
    rows = [(f"id{i}", rng.choice(["", None, f"t{i // 3}", f"t{i // 3}"]), f"n{i // 3}", rng.choice("ab")) for i in range(2400)]
    counted, tallies = [], dependencies._tallies

    def counting(orders, candidates, across):
        found = tallies(orders, candidates, across)
        tests = sum(len(targets) for _, targets in candidates)
        counted.append((found.where("key is not null").count(), tests, across))
        return found

    monkeypatch.setattr(dependencies, "_tallies", counting)
    monkeypatch.setattr(dependencies, "RANGE_ROWS", 200)
    names = ["id", "place", "name", "kind"]
    found = dependencies.column_dependencies(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), 0.05)
    assert {tuple(r) for r in found.collect()} == minimal_sets(set(rows), names, 0.05)
    assert all(n == 0 for n, _, across in counted if not across)
    shuffled, tests = (sum(c[i] for c in counted if c[2]) for i in (0, 1))
    assert 0 < shuffled < 0.1 * tests * len(rows)


def test_dependencies_of_an_empty_table(spark):
    assert dependencies.column_dependencies(spark.createDataFrame([], "a string, b string")).count() == 0


def test_stored_profiles_merge(spark, scratch):
    path = str(scratch / "profiles")
    first = spark.range(3000).select(F.col("id").cast("string").alias("a"), F.lit(None).cast("string").alias("b"), F.lit("").alias("c"))
    second = first.withColumn("a", (F.col("a").cast("int") + 1500).cast("string"))
    store_profile(first, path, "F", "one")
    store_profile(second, path, "F", "two")
    store_profile(second, path, "F", "two")  # again, as after a failure
    store_profile(first.limit(0), path, "G", "one")
    found = {(r["source"], r["column_name"]): tuple(r)[2:] for r in merged_profiles(spark, path).collect()}
    assert found["F", "a"] == (6000, 6000, pytest.approx(4500, rel=0.05))
    assert found["F", "b"] == (6000, 0, 0.0) and found["F", "c"] == (6000, 6000, 1.0)
    assert [found["G", c] for c in "abc"] == [(0, 0, 0.0)] * 3


def test_alignment_takes_the_strongest_pairs_first(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(900):
        topic = rng.randrange(8)
        a = {f"a{topic}"} | ({f"a{rng.randrange(8)}"} if rng.random() < 0.4 else set())
        b = {f"b{topic if rng.random() < 0.6 else rng.randrange(8)}"} | ({f"b{(topic + 1) % 8}"} if rng.random() < 0.5 else set())
        rows.append((rng.choice(["F-G", "F-W"]), sorted(a), sorted(b)))
    table = spark.createDataFrame([*rows, ("F-G", None, ["b1"]), ("F-G", [], ["b1"])], "source_pair string, labels_a array<string>, labels_b array<string>")
    expected = {}
    for pair in ("F-G", "F-W"):
        own = [(set(a), set(b)) for p, a, b in rows if p == pair]
        scored = []
        for x, y in itertools.product({x for a, _ in own for x in a}, {y for _, b in own for y in b}):
            a, b, n = sum(x in s for s, _ in own), sum(y in s for _, s in own), len(own)
            t = sum(x in s and y in z for s, z in own)
            if t >= 5 and t * n > a * b and n * (t * n - a * b) ** 2 / (a * b * (n - a) * (n - b)) >= 10.83:
                scored.append((-t / (a + b - t), x, y, t))
        taken = set()
        for strength, x, y, t in sorted(scored):
            if not {x, y} & taken:
                taken |= {x, y}
                expected[pair, x, y] = (t, -strength)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in align_labels(table).collect()}
    assert expected and found == {k: (t, pytest.approx(s)) for k, (t, s) in expected.items()}
    assert align_labels(table.limit(0)).count() == 0


def test_one_record_per_company(spark):
    rows = [
        ("b.com", "", "", "", "+1 555 0100", "Acme Ltd", 30),
        ("a.com", "", "", "", "15550100", "ACME", 20),
        ("a.com", "", "", "", "15550100", "acme and co", 40),
        ("c.com", "", "", "", "0100", "Acme", 12),  # too few digits
        ("c.com", "", "", "", "0100", "Acme", 12),
        ("d.com", "", "", "", "15550100", "Ltd", 11),  # no telling word
        ("e.com", "", "", "", "15550100", "会社", 11),
    ]
    found = merge_companies(spark.createDataFrame(rows, "domain string, category string, country string, region string, phone string, name string, score int"))
    assert found.columns == [*GOLDEN_COLUMNS, "domains", "records"]
    assert {(r["name"], r["score"], tuple(r["domains"]), r["records"]) for r in found.collect()} == {
        ("acme and co", 40, ("a.com", "b.com"), 3),
        ("Acme", 12, ("c.com",), 2),
        ("Ltd", 11, ("d.com",), 1),
        ("会社", 11, ("e.com",), 1),
    }


def plain_silences(rows: list[tuple]) -> set[tuple]:
    hour, end = dt.timedelta(hours=1), max(at for _, at in rows)
    found = set()
    for source in {s for s, _ in rows}:
        times = sorted(at for s, at in rows if s == source)
        found |= {(source, a, a + hour, b) for a, b in itertools.pairwise(times) if b - a > hour}
        if end - times[-1] > hour:
            found.add((source, times[-1], times[-1] + hour, None))
    return found


def test_silence_alarms_whatever_the_batches(spark, scratch):
    """Four deliveries, read in two runs of the stream: alarms are raised early and closed later, once each."""
    rng = random.Random(7)
    at, rows = dt.datetime(2026, 3, 1), []
    for _ in range(80):
        at += dt.timedelta(minutes=rng.choice([0, 7, 20, 60, 61, 90]))
        rows.append((rng.choice("FFFFGW"), at))
    rows += [("F", at + dt.timedelta(minutes=30 * i)) for i in range(1, 5)]
    root = scratch / "silences"
    landing, activity, alarms, checkpoint = (str(root / n) for n in ("landing", "activity", "alarms", "checkpoint"))

    def land(part):
        full = [(i, s, None, "upsert", t, t, None, None, None, None, None) for i, (s, t) in enumerate(part)]
        spark.createDataFrame(full, updates_stream.UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    for start in (0, 42):
        land(rows[start : start + 21])
        land(rows[start + 21 : start + 42])
        updates_stream.run_silence_stream(spark, landing, activity, alarms, checkpoint, files_per_batch=1)
        seen = updates_stream.read_alarms(spark, alarms).collect()
        assert {tuple(r) for r in seen} == plain_silences(rows[: start + 42]) and len(seen) == len({r[:2] for r in seen})


def test_silences_of_exactly_an_hour_or_none(spark):
    start = dt.datetime(2026, 3, 1, 0, 30)
    rows = [("F", start), ("F", start + dt.timedelta(hours=1)), ("G", start), ("G", start + dt.timedelta(hours=1, microseconds=1))]
    table = spark.createDataFrame(rows, "source string, received_at timestamp")
    assert {tuple(r) for r in silences(hourly_activity(table)).collect()} == plain_silences(rows)
    assert silences(hourly_activity(table.limit(0))).count() == 0
