"""The comparison keys of names, categories, phones and locations in plain Python."""

from __future__ import annotations

import re

STOP = {"ltd", "limited", "and", "inc", "incorporation", "company", "co", "gmbh"}


def name_key(v):
    if v is None:
        return None
    if v == "":
        pieces = [""]
    else:
        stripped = v.rstrip(" ")
        pieces = [] if stripped == "" else stripped.split(" ")
    words = {re.sub(r"[^A-Za-z0-9_]", "", p).lower() for p in pieces} - STOP
    return tuple(sorted(words)) or None


def jtrim(s):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def category_keys(v):
    if v is None:
        return set()
    if v == "":
        tokens = [""]
    else:
        stripped = v.rstrip("|")
        tokens = [] if stripped == "" else stripped.split("|")
    return {k for k in (jtrim(t.lower()) for t in tokens) if k}


def phone_key(v):
    k = None if v is None else re.sub(r"[^0-9]", "", v)
    return k or None


def location_key(p):
    k = None if p is None else jtrim(p["country"].lower())
    return k or None
