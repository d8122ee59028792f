"""Voting keys of a single source record: what two records must share to agree on an attribute.

A key is null where the record can't vote: a name without words, a category without a
non-blank token, a phone without digits, a location that lacks a part or has a blank country.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkfuse.functions.keys import category_key, category_tokens, location_key, name_key, phone_key


def _unless_empty(key: Column) -> Column:
    return F.when(key != "", key)


def voting_keys(name: Column, category: Column, phone: Column, country: Column, region: Column) -> dict[str, Column]:
    """Attribute to key: text for phones and locations, else a sorted array of words or tokens."""
    words = name_key(name)
    tokens = F.array_sort(F.array_distinct(F.filter(F.transform(category_tokens(category), category_key), lambda k: k != "")))
    return {
        "name": F.when(F.size(words) > 0, words),
        "category": F.when(F.size(tokens) > 0, tokens),
        "phone": _unless_empty(phone_key(phone)),
        "location": F.when(region.isNotNull(), _unless_empty(location_key(country))),
    }
