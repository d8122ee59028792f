"""Secret scans against Python's own regular expressions.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import re
import string
import time

from linkfuse.llm import secrets

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[2])))


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    key = lambda signs, n: "".join(rng.choices(signs, k=n))
    parts = [
        "password=", "PassWd : '", 'secret"="', "token=token: abcdefgh", "api_key=", "APIKEY = ", "token: ab1", "AKIA",
        "AKIAAKIA", "𝔘𝔫 é ", "plain words here ", "\n", "=", "'", " ", "deadbeef" * 3, "0123456789abcdef01234567g",
    ]
    texts: list[str | None] = [None, "", "password=hunter2", "𝔘 token='𝔘' secret=longenough"]
    for _ in range(300):
        pick = [rng.choice(parts) if rng.random() < 0.6 else key(string.ascii_uppercase + string.digits, rng.randrange(4, 24)) for _ in range(12)]
        texts.append("".join(pick))
    return texts


def test_base_spans_match_regular_expressions(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, id int")
    for row in secrets.find_secrets(docs, "doc_id", "text").collect():
        text = texts[row["id"]] or ""
        got = [(s["start"], s["end"], s["kind"]) for s in row["spans"] if s["kind"] != secrets.RANDOM]
        assert got == base_spans(text), text
        assert all(text[: s["end"]].endswith(s["secret"]) for s in row["spans"])


def test_random_strings_are_found_and_ordinary_ones_left(spark):
    rng = random.Random(8)
    signs = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(signs, k=rng.choice([44, 64, 88]))) for _ in range(60)]
    ordinary = [
        "getUserNameFromTheCustomerOrderTable2", "internationalizationOfTheApplication2024Settings",
        "abcdefghijklmnopqrstuvwxyz0123456789", "aaaaaaaaaaaaaaaaaaaa1111111111111111111", "ABCDEFGHabcdefgh12345678ABCDEFGHabcdefgh",
    ]
    rows = list(enumerate(f"see {k} there" for k in keys + ordinary * 5))
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    hits = {r["id"] for r in found if any(s["kind"] == secrets.RANDOM for s in r["spans"])}
    assert len([i for i in hits if i < 60]) >= 57
    assert not [i for i in hits if i >= 60]


def test_values_right_after_an_equals_sign_are_found(spark):
    rng = random.Random(9)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=64)) for _ in range(60)]  # made up for the test
    forms = ["AWS_SECRET_ACCESS_KEY={}", "export PRIVATE_KEY={}== # mine", "https://example.org/get?sig={}&page=2"]
    rows = [(i, forms[i % 3].format(k)) for i, k in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: [s["secret"].rstrip("=") for s in r["spans"]] for r in secrets.find_secrets(docs, "doc_id", "text").collect()}
    assert sum(found[i] == [k] for i, k in enumerate(keys)) >= 57
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs, "text").collect()}
    assert sum(clean[i] == forms[i % 3].replace("{}==", "{}").format("[secret]") for i in clean) >= 57


def test_short_keys_are_found_among_many_ordinary_strings(spark):
    rng = random.Random(10)
    signs = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(signs, k=20 + i % 21)) for i in range(63)]  # made up for the test
    words = "get user name from the customer order table find next page update account history remove index value".split()
    joints = [str.title, lambda w: "_" + w, lambda w: "/" + w, lambda w: "-" + w]
    ordinary = ["".join(map(joints[i % 4], rng.choices(words, k=rng.randint(5, 8)))) + str(i % 100) for i in range(3000)]
    rows = list(enumerate(f"see {k} there" for k in keys + ordinary))
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    hits = {r["id"] for r in found if any(s["kind"] == secrets.RANDOM for s in r["spans"])}
    assert len([i for i in hits if i < 63]) >= 56
    assert len([i for i in hits if i >= 63]) <= 1


def test_redaction_leaves_no_secret_and_all_else(spark):
    rows = [
        (1, "my password = 'hunter22' ok", "a"), (2, None, "b"), (3, "nothing here", None), (None, "AKIA" + "Z7" * 9, "c"),
        (5, "𝔘 token=" + "ab12" * 8 + " end", "d"), (5, "", "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    clean = secrets.redact(docs, "text")
    assert clean.columns == docs.columns
    assert [tuple(r) for r in clean.collect()] == [
        (1, "my password = '[secret]' ok", "a"), (2, None, "b"), (3, "nothing here", None), (None, "[secret]", "c"),
        (5, "𝔘 token=[secret] end", "d"), (5, "", "d"),
    ]
    assert secrets.redact(docs.limit(0), "text").count() == 0
    assert secrets.find_secrets(docs.limit(0), "doc_id", "text").count() == 0


def test_long_strings_and_many_secrets_take_linear_time(spark):
    rng = random.Random(11)
    signs = string.ascii_letters + string.digits + "+/"
    hashes = lambda n, end: end.join("".join(rng.choices("0123456789abcdef", k=64)) for _ in range(n))  # made up for the test

    def seconds(texts: list[str]) -> float:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        began = time.monotonic()
        found = {r["id"]: sum(s["kind"] == secrets.HEX for s in r["spans"]) for r in secrets.find_secrets(docs, "doc_id", "text").collect()}
        clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs, "text").collect()}
        assert found[1] == clean[1].count("[secret]") == texts[1].count("\n") + 1
        assert found[2] == clean[2].count("[secret]") == texts[2].count(" ") + 1
        return time.monotonic() - began

    texts = lambda n: ["".join(rng.choices(signs, k=n * 10)), hashes(n // 10, "\n"), hashes(n // 10, " ")]
    seconds(texts(100))
    short, long = seconds(texts(2_000)), seconds(texts(20_000))
    assert long < 20 * short, (short, long)
