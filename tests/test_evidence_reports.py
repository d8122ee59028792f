"""Evidence reports checked against plain-Python versions over each entity's candidates."""

from __future__ import annotations

import collections
import re

import pytest

from compare import assert_same_rows
from conftest import data_root
from linkfuse.plans import fusion
from plain_keys import category_keys, location_key, name_key, phone_key

@pytest.fixture(scope="module")
def candidates(spark):
    return fusion.entity_candidates(spark, str(data_root() / "sf0.01")).collect()


def test_cross_source_agreement_rates(spark, candidates):
    order = {"name": "FGW", "category": "FGW", "phone": "GFW", "location": "WGF"}
    column = {"name": "names", "category": "categories", "phone": "phones", "location": "locations"}
    key = {"name": name_key, "phone": phone_key, "location": location_key}
    counts = collections.Counter()
    for e in candidates:
        for a, b in (("F", "G"), ("F", "W"), ("G", "W")):
            for attr, srcs in order.items():
                va = e[column[attr]][srcs.index(a)]
                vb = e[column[attr]][srcs.index(b)]
                if attr == "category":
                    ka, kb = category_keys(va), category_keys(vb)
                    both, agree = bool(ka and kb), bool(ka & kb)
                else:
                    ka, kb = key[attr](va), key[attr](vb)
                    both = ka is not None and kb is not None
                    agree = both and ka == kb
                counts[(f"{a}-{b}", attr, "both")] += both
                counts[(f"{a}-{b}", attr, "agree")] += agree
    expected = [
        (p, attr, counts[(p, attr, "both")], counts[(p, attr, "agree")])
        for p in ("F-G", "F-W", "G-W")
        for attr in order
    ]
    got = [tuple(r) for r in fusion.cross_source_agreement_rates(spark, str(data_root() / "sf0.01")).collect()]
    assert_same_rows(got, expected)


def test_name_variants(spark, candidates):
    expected = []
    for e in candidates:
        if e["sources"] < 2:
            continue
        names = sorted({n for n in e["names"] if n}, key=lambda s: s.encode("utf-8"))
        keys = {name_key(n) for n in e["names"] if n is not None} - {None}
        expected.append((e["domain"], tuple(names), len(keys)))
    got = [(r["domain"], tuple(r["names"]), r["distinct_keys"])
           for r in fusion.name_variants_per_domain(spark, str(data_root() / "sf0.01")).collect()]
    assert_same_rows(got, expected)


def test_empty_key_name_agreements(spark, candidates):
    expected = []
    for e in candidates:
        keys = [name_key(n) for n in e["names"]]
        sizes = collections.Counter(k for k in keys if k is not None)
        if not sizes:
            continue
        best = max(sizes.values())
        winner = next(k for k in keys if k is not None and sizes[k] == best)
        if best >= 2 and winner == ("",):
            group = [n for n, k in zip(e["names"], keys) if k == ("",)]
            longest = group[0]
            for n in group[1:]:
                if len(n) > len(longest):
                    longest = n
            expected.append((e["domain"], tuple(group), longest))
    got = [(r["domain"], tuple(r["names"]), r["name"])
           for r in fusion.empty_key_name_agreements(spark, str(data_root() / "sf0.01")).collect()]
    assert expected, "the data holds entities agreeing only on the empty key"
    assert_same_rows(got, expected)
