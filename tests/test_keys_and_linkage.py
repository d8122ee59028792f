"""Domain validation, comparison keys and the linkage of feed rows into entities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkfuse.functions.keys import category_tokens, is_valid_domain, jtrim, name_key, phone_key, phone_shape
from linkfuse.operators.linkage import linked_entities
from linkfuse.sources.feeds import PLACES, SOCIAL, WEBSITE

VALID = [
    "example.com", "www.a.co.uk", "xn--bcher-kva.de", "_dmarc.a.com", "localhost", "10.0.0.1",
    "-a.com", "a-.com", "a.com-", "a" * 62 + ".com",
]
INVALID = [
    "a" * 63 + ".com", "Example.com", "a.com.", "a..com", "-a.b.com", "a_b.com", "", " a.com",
    "a.com\n", "http://a.com", "bücher.de", None,
]


def test_domain_grammar(spark):
    rows = [(d, True) for d in VALID] + [(d, False) for d in INVALID]
    df = spark.createDataFrame(rows, "domain string, expected boolean")
    got = {(r["domain"], r["expected"]): r["valid"] for r in df.select("*", is_valid_domain("domain").alias("valid")).collect()}
    for (domain, expected), valid in got.items():
        assert valid == expected, repr(domain)


@pytest.mark.parametrize(
    "name,key",
    [
        ("Tools, Acme Inc.", ["acme", "tools"]),
        ("A & B", ["", "a", "b"]),
        ("東京", [""]),
        (" ", []),
        ("", [""]),
        ("Acme  Co", ["", "acme"]),
        ("Acme ", ["acme"]),
    ],
)
def test_name_key(spark, name, key):
    assert spark.createDataFrame([(name,)], "n string").select(name_key("n")).first()[0] == key


@pytest.mark.parametrize(
    "value,tokens",
    [("Cafe|cafe", ["Cafe", "cafe"]), ("Cafe|Cafe", ["Cafe"]), ("|", []), ("", [""]), ("Bar|", ["Bar"]),
     ("|Bar", ["", "Bar"])],
)
def test_category_tokens(spark, value, tokens):
    assert spark.createDataFrame([(value,)], "c string").select(category_tokens("c")).first()[0] == tokens


def test_phone_key_shape_and_trim(spark):
    row = spark.createDataFrame([("+1 613-555-0142", "\t x \x01")], "p string, t string").select(
        phone_key("p"), phone_shape("p"), jtrim("t")
    ).first()
    assert tuple(row) == ("16135550142", "+9 999-999-9999", "x")


def feeds(spark, f_domains, g_domains, w_domains):
    def table(spec, domains, extra):
        rows = [tuple(d if c == spec.key else (extra if c in ("name", "legal_name") else None)
                      for c in spec.columns) for d in domains]
        return spark.createDataFrame(rows, spec.schema)

    return table(SOCIAL, f_domains, "f"), table(PLACES, g_domains, "g"), table(WEBSITE, w_domains, "w")


PATTERNS = [
    (["a.com"], ["a.com"], ["a.com"], {(True, True, True): 1}),
    (["a.com"], ["a.com", "a.com"], ["a.com"], {(True, False, True): 1, (False, True, False): 2}),
    ([], ["a.com", "a.com"], [], {(False, True, False): 2}),
    ([], [], ["a.com"], {(False, False, True): 1}),
    (["a.com", "a.com"], ["a.com"], [], {(True, True, False): 2}),
    (["a.com", "a.com"], [], ["a.com", "a.com"], {(True, False, True): 4}),
    (["A.com"], ["a.com"], [None], {(False, True, False): 1}),
]


@pytest.mark.parametrize("f,g,w,expected", PATTERNS)
def test_linkage_patterns(spark, f, g, w, expected):
    ent = linked_entities(*feeds(spark, f, g, w))
    got = {}
    for r in ent.select(
        F.col("f").isNotNull().alias("a"), F.col("g").isNotNull().alias("b"), F.col("w").isNotNull().alias("c")
    ).collect():
        got[tuple(r)] = got.get(tuple(r), 0) + 1
    assert got == expected


def test_every_valid_row_lands_in_one_entity(spark):
    f, g, w = feeds(spark, ["a.com", "b.com", "bad domain"], ["b.com", "c.com", "c.com", "d.com"], ["a.com", "d.com"])
    ent = linked_entities(f, g, w)
    assert ent.where(F.col("f").isNotNull()).count() == 2
    assert ent.where(F.col("g").isNotNull()).count() == 4
    assert ent.where(F.col("w").isNotNull()).count() == 2
    assert ent.count() == 5


def test_website_name_prefers_legal_name(spark):
    rows = [
        tuple({"root_domain": "a.com", "legal_name": "", "site_name": "Site"}.get(c) for c in WEBSITE.columns),
        tuple({"root_domain": "b.com", "legal_name": "Legal", "site_name": "Site"}.get(c) for c in WEBSITE.columns),
        tuple({"root_domain": "c.com", "legal_name": None, "site_name": None}.get(c) for c in WEBSITE.columns),
    ]
    f, g, _ = feeds(spark, [], [], [])
    w = spark.createDataFrame(rows, WEBSITE.schema)
    got = {r["domain"]: r["w"]["name"] for r in linked_entities(f, g, w).collect()}
    assert got == {"a.com": "Site", "b.com": "Legal", "c.com": None}


def test_results_do_not_depend_on_partitioning(spark):
    f, g, w = feeds(spark, [f"d{i}.com" for i in range(40)], [f"d{i % 25}.com" for i in range(50)],
                    [f"d{i}.com" for i in range(10, 60)])
    def rows(ent):
        return sorted(repr(tuple(r)) for r in ent.collect())

    one = rows(linked_entities(f.coalesce(1), g.coalesce(1), w.coalesce(1)))
    many = rows(linked_entities(f.repartition(7), g.repartition(5), w.repartition(3)))
    assert one == many and len(one) == 110
