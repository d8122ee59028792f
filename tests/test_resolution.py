"""Attribute resolution and scoring on hand-built entities.

Each case lists the candidates of one attribute by source (F, G, W) and the
expected value with its ``defined`` and ``similarity`` evidence.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from linkfuse.operators.linkage import RECORD_TYPE
from linkfuse.operators.survivorship import golden_records, resolve_entities

FIELDS = ("name", "category", "phone", "country", "region")
REC = T.StructType([T.StructField(k, T.StringType()) for k in FIELDS])
SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("f", REC),
        T.StructField("g", REC),
        T.StructField("w", REC),
    ]
)


def rec(**kw):
    return tuple(kw.get(k) for k in FIELDS)


def entities(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select("domain", *[df[c].cast(RECORD_TYPE).alias(c) for c in ("f", "g", "w")])


def resolve(spark, rows, **opts):
    return {r["domain"]: r for r in resolve_entities(entities(spark, rows), **opts).collect()}


# Two example companies, each seen by up to three sources.
MALL = "Malls & Shopping Centers"
ELEC = "Electric Supplies & Power Generation"
CHURCH = "Churches & Religious Organizations"
F1 = rec(name="Deep Electrical Supply", category=MALL, phone="+17802453880", country="canada", region="alberta")
G1 = rec(name="Deep Electrical Supply Ltd.", category=ELEC, phone="+17802453880", country="canada", region="alberta")
W1 = rec(name="Deep Electrical Supply Ltd", category=ELEC, phone="17802453880", country="canada", region="alberta")
F2 = rec(name="Abundant Life Church", category=f"{CHURCH}|{CHURCH}|{CHURCH}", phone="+14032461804",
         country="canada", region="alberta")
G2 = rec(name="Abundant Life Church", category=CHURCH, phone="+14032461804", country="canada", region="alberta")
W2 = rec(name="abundant life church", category=CHURCH, phone="14032461804", country="canada", region="alberta")


def test_example_companies_scores_and_values(spark):
    rows = [
        ("f1", F1, None, None),
        ("f1g1", F1, G1, None),
        ("f1g1w1", F1, G1, W1),
        ("w2", None, None, W2),
        ("g2w2", None, G2, W2),
        ("f2g2w2", F2, G2, W2),
    ]
    got = {r["domain"]: r for r in golden_records(resolve_entities(entities(spark, rows))).collect()}
    expected = {
        "f1": (14, "Deep Electrical Supply", MALL, "+17802453880"),
        "f1g1": (40, "Deep Electrical Supply Ltd.", MALL, "+17802453880"),
        "f1g1w1": (64, "Deep Electrical Supply Ltd.", ELEC, "+17802453880"),
        "w2": (14, "abundant life church", CHURCH, "14032461804"),
        "g2w2": (44, "Abundant Life Church", CHURCH, "+14032461804"),
        "f2g2w2": (66, "Abundant Life Church", CHURCH, "+14032461804"),
    }
    for domain, (score, name, category, phone) in expected.items():
        r = got[domain]
        assert (r["score"], r["name"], r["category"], r["phone"]) == (score, name, category, phone), domain
        assert (r["country"], r["region"]) == ("canada", "alberta")


NAME_CASES = [
    ("Acme Tools", "Tools, Acme Inc.", None, "Tools, Acme Inc.", 2, 2),
    ("Alpha", "Beta", "Beta Ltd", "Beta Ltd", 3, 2),
    ("Alpha", "Beta", "Gamma", "Alpha", 3, 0),
    ("ACME", "acme", None, "ACME", 2, 2),
    ("Ltd", "Ltd", None, "Ltd", 2, 0),
    ("A & B", "A and B", None, "A & B", 2, 0),
    ("Acme ", "Acme", None, "Acme ", 2, 2),
    (" Acme", "Acme", None, " Acme", 2, 0),
    (" ", " ", None, " ", 2, 0),
    ("", "", "Acme", "", 1, 2),
    ("", "Acme", None, "", 1, 0),
    ("東京", "大阪府", None, "大阪府", 2, 2),
    (None, None, None, "", 0, 0),
]


@pytest.mark.parametrize("f,g,w,value,defined,similarity", NAME_CASES)
def test_name(spark, f, g, w, value, defined, similarity):
    r = resolve(spark, [("d", rec(name=f), rec(name=g), rec(name=w))])["d"]
    assert (r["name"], r["name_defined"], r["name_similarity"]) == (value, defined, similarity)


CATEGORY_CASES = [
    ("Bar|Cafe", "cafe", None, "Cafe", 2, 2),
    ("Bar| Cafe", "Cafe", None, " Cafe", 2, 2),
    ("Bar|Cafe", "Gym", None, "Bar|Cafe", 2, 0),
    ("Cafe|Cafe", None, None, "Cafe|Cafe", 1, 0),
    ("Cafe|cafe", None, None, "Cafe", 1, 2),
    ("Cafe|cafe", "CAFE", "Cafe", "Cafe", 3, 4),
    ("Bar|Cafe", "Cafe", "Bar", "Bar", 3, 2),
    ("|", None, None, "|", 1, 0),
]


@pytest.mark.parametrize("f,g,w,value,defined,similarity", CATEGORY_CASES)
def test_category(spark, f, g, w, value, defined, similarity):
    r = resolve(spark, [("d", rec(category=f), rec(category=g), rec(category=w))])["d"]
    assert (r["category"], r["category_defined"], r["category_similarity"]) == (value, defined, similarity)


PHONE_CASES = [
    ("+1 555-0100", "15550100", None, "+1 555-0100", 2, 2),
    ("1-23", "12-3", None, "12-3", 2, 2),
    ("111", "222", "333", "222", 3, 0),
    ("+15550100", "5550100", None, "5550100", 2, 0),
    ("n/a", "n/a", None, "n/a", 2, 0),
]


@pytest.mark.parametrize("f,g,w,value,defined,similarity", PHONE_CASES)
def test_phone(spark, f, g, w, value, defined, similarity):
    r = resolve(spark, [("d", rec(phone=f), rec(phone=g), rec(phone=w))])["d"]
    assert (r["phone"], r["phone_defined"], r["phone_similarity"]) == (value, defined, similarity)


def pair(p):
    return {} if p is None else {"country": p[0], "region": p[1]}


LOCATION_CASES = [
    (("ca", "ab"), ("ca", "on"), None, ("ca", "on"), 2, 2),
    (("CA", "ab"), ("us", "tx"), ("ca", "qc"), ("ca", "qc"), 3, 2),
    (("ca", "ab"), ("us", "tx"), ("de", "by"), ("ca", "ab"), 3, 0),
    (("ca", None), None, None, ("", ""), 0, 0),
    (("ca", ""), None, None, ("", ""), 0, 0),
    (("ca", ""), ("ca", ""), None, ("ca", ""), 0, 2),
    (("ca", "ab"), None, ("us", ""), ("us", ""), 1, 0),
]


@pytest.mark.parametrize("f,g,w,value,defined,similarity", LOCATION_CASES)
def test_location(spark, f, g, w, value, defined, similarity):
    r = resolve(spark, [("d", rec(**pair(f)), rec(**pair(g)), rec(**pair(w)))])["d"]
    got = ((r["country"], r["region"]), r["location_defined"], r["location_similarity"])
    assert got == (value, defined, similarity)


def test_strict_location_needs_region_agreement(spark):
    rows = [("d", rec(country="ca", region="ab"), rec(country="ca", region="on"), None)]
    assert resolve(spark, rows)["d"]["location_similarity"] == 2
    strict = resolve(spark, rows, strict_location=True)["d"]
    assert (strict["location_similarity"], strict["country"], strict["region"]) == (0, "ca", "ab")


def test_strict_names_ignore_empty_pieces(spark):
    rows = [
        ("amp", rec(name="A & B"), rec(name="A and B"), None),
        ("lead", rec(name=" Acme"), rec(name="Acme"), None),
        ("empty", rec(name=""), rec(name=""), rec(name="Acme")),
    ]
    got = resolve(spark, rows, strict_names=True)
    assert got["amp"]["name_similarity"] == 2
    assert got["lead"]["name_similarity"] == 2
    assert got["empty"]["name_similarity"] == 0


def test_rules_and_sources(spark):
    rows = [("d", rec(name="Alpha", phone="111"), rec(name="Beta", phone="111"), None)]
    r = resolve(spark, rows)["d"]
    assert (r["name_rule"], r["name_source"]) == ("conflict", "F")
    # Phones agree; both are equally long, so the first in G, F order wins.
    assert (r["phone_rule"], r["phone_source"]) == ("agreement", "G")
    assert (r["category_rule"], r["category_source"]) == ("none", None)


def test_no_output_value_is_null(spark):
    rows = [("d", rec(), None, None), ("e", None, rec(name=""), None)]
    for r in golden_records(resolve_entities(entities(spark, rows))).collect():
        assert None not in tuple(r)
    assert resolve(spark, rows)["d"]["score"] == 10
