"""Secrets in text: known shapes, and strings that a battery of randomness tests finds.

Everything here is a Spark expression.  Three shapes are always reported:
assignments (``password = ...``), access keys and long hexadecimal runs.

Other secrets show by their randomness.  Strings of ``MIN_LENGTH`` or more
characters of the common encodings are candidates when they mix letters with
digits or upper with lower case.  For each, the smallest encoding that holds
all its characters is inferred.  Three tests hold it against what ordinary names
and paths of that length would give:

* chi-squared: how evenly the characters are spread over the alphabet.  Ordinary
  words repeat some letters far more often than random strings do.
* runs of one character class (upper case, lower case, digits), which are short
  in random strings.
* correlation of each letter with the next: most pairs in ordinary words are
  among a few common ones.

The normal scores of all three add up to one ``p``; a small one speaks for a key.
Counters, alphabets and filler are even but ordered: a string is dropped if its
runs above and below the middle of the alphabet, or the correlation of the places
of neighbours in it, are unlikely for a random one.

Short strings can look random by chance and there are many of them, so each
band of lengths has its own threshold: the largest ``p`` at which, by the
Benjamini-Hochberg rule over all of the corpus's candidates in that band, at
most ``FALSE_SHARE`` of the findings are expected to be false.

A null text is an empty text, without findings.  Positions count code points.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.session import stored

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = [ASSIGN, ACCESS, HEX, RANDOM]

#: Each base shape: its pattern, the group that holds the secret, and the least length of that group.
SHAPES = {
    ASSIGN: (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
    ),
    ACCESS: (r"AKIA[A-Z0-9]+", 0, 20),
    HEX: (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}

MIN_LENGTH = 20
#: An equals sign may stand before a candidate, as in ``NAME=...``; after it, it is padding unless a value follows.
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}+(?:={{1,2}}(?![A-Za-z0-9+/_=-]))?"
FALSE_SHARE = 0.01
#: A string is dropped when runs or correlation are less likely than this in a random one.
ORDERED_P = 0.001
#: Lower ends of the length bands.
BANDS = [20, 28, 40, 64]
#: p-values are counted in steps of a tenth of a power of ten, up to this power.
LEAST_POWER = 30

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the narrowest: pattern of a whole string, alphabet in order, and the
#: chances that two and that three characters of ordinary text within it are equal.
ENCODINGS = [
    ("^[0-9a-f]+$", DIGITS + LOWER[:6], 0.14, 0.028),
    ("^[0-9A-F]+$", DIGITS + UPPER[:6], 0.14, 0.028),
    ("^[A-Z2-7]+$", UPPER + "234567", 0.07, 0.0065),
    ("^[a-z0-9]+$", DIGITS + LOWER, 0.068, 0.0062),
    ("^[A-Z0-9]+$", DIGITS + UPPER, 0.068, 0.0062),
    ("", DIGITS + UPPER + LOWER + "+/-_", 0.06, 0.0052),
]

#: Shares of neighbours in ordinary names that change class, other than from a capital to the word
#: it opens, and of neighbouring letters that are a common pair; both lean towards random strings.
USUAL_CHANGES, USUAL_COMMON = 0.2, 0.7
CHANGES = ["0a", "0A", "a0", "aA", "A0"]
ALIKE = ["00", "aa", "AA", "Aa"]
LETTERS = ["aa", "aA", "Aa", "AA"]
COMMON_PAIRS = """
ab ac ad ag ai al am an ap ar as at ba bl bu ca ce ch ck cl co ct da de di do ea ec ed ee ef el em en ep eq er
es et ex fa fi fo fr fu ge gs ha he hi ho ic id ie ig il im in io ir is it ke la ld le lf li ll lo ls lt lu ma
me mi mo mp na nc nd ne ng ni no ns nt ob oc od ol om on oo op or os ot ou ow pa pe pi pl po pp pr pt py qu ra
re rg ri rk rm rn ro rr rs rt ru ry sc se sh si so sp ss st su ta te th ti to tr ts tt tu ty ua ue ul um un up
ur us ut va ve wa wi xc xt yp ys yt
""".split()

SPAN = "array<struct<start:int,end:int,kind:string,secret:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value taken once, however often it is used; costly ones would be taken each time."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, in about log n passes; ``join`` gets null where there are none."""

    def double(done: Column, step: Column) -> Column:
        return F.transform(done, lambda x, at: join(x, F.get(done, at - F.pow(F.lit(2), step).cast("int"))))

    return _let(values, lambda v: F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(v))) - 1), v, double))


def _matches(text: Column, pattern: str, group: int, kind: str) -> Column:
    """All non-overlapping matches with their places.

    Splitting a text by a pattern gives what lies between the matches; its
    lengths and those of the matches add up to the places.
    """
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    secret = F.regexp_extract_all(text, regex, F.lit(group)) if group else whole
    lengths = F.zip_with(
        F.arrays_zip(whole.alias("whole"), secret.alias("secret")), F.split(text, pattern, -1),
        lambda part, gap: F.struct(
            (F.length(gap) + F.length(part["whole"])).alias("end"), F.length(part["whole"]).alias("size"), part["secret"].alias("secret")
        ),
    )
    parts = F.filter(lengths, lambda part: part["size"].isNotNull())  # the last gap has no match after it

    def place(parts: Column) -> Column:
        ends = _running(F.transform(parts, lambda part: part["end"]), lambda x, before: x + F.coalesce(before, F.lit(0)))
        return F.zip_with(
            parts, ends, lambda part, end: F.struct(
                (end - part["size"]).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["secret"].alias("secret")
            )
        )

    found = _let(parts, place)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _below(value: Column) -> Column:
    """Chance of a standard normal value below ``value`` (Börjesson and Sundberg; within 0.3% far out, too)."""

    def chance(z: Column) -> Column:
        tail = F.exp(-z * z / 2) / (2 * math.pi) ** 0.5 / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z < 0, tail).otherwise(1 - tail)

    return _let(value, chance)


def _neighbours(signs: Column) -> Column:
    """Each sign with the next; the last gives null."""
    return F.zip_with(signs, F.slice(signs, 2, 1 << 30), lambda x, y: F.concat(x, y))


def _numbers(pairs: Column, **wanted: list[str]) -> Column:
    """How many of the pairs are among those listed under each name."""
    return _let(pairs, lambda p: F.struct(*(F.size(F.filter(p, lambda x: x.isin(own))).cast("double").alias(k) for k, own in wanted.items())))


def _excess(found: Column, of: Column, share: float) -> Column:
    """Normal score of ``found`` cases among ``of`` that have a chance of ``share`` each."""
    return (found - share * of) / F.sqrt(F.greatest(share * (1 - share) * of, F.lit(1.0)))


def _tested(span: Column, name: str) -> Column:
    """The span with ``power``, minus ten times the logarithm of its p-value; negative for ordered strings."""
    value = F.rtrim(span["secret"], F.lit("="))
    encoding = F.coalesce(*(
        F.when(value.rlike(pattern), F.struct(F.lit(a).alias("alphabet"), F.lit(two).alias("two"), F.lit(three).alias("three")))
        for pattern, a, two, three in ENCODINGS
    ))

    def measure(e: Column) -> Column:
        n, size = F.length(value).cast("double"), F.length(e["alphabet"])
        signs = F.split(value, "")
        places = F.transform(signs, lambda c: F.instr(e["alphabet"], c).cast("double"))
        squares = F.aggregate(
            F.array_distinct(signs), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(value, c, F.lit(""))), 2)
        )
        # chi-squared over the alphabet is size / n * squares - n, which rises with the number of equal pairs
        pairs = n * (n - 1) / 2
        usual = pairs * e["two"]
        spread = F.sqrt(usual * (1 - e["two"]) + n * (n - 1) * (n - 2) * (e["three"] - e["two"] * e["two"]))
        even = ((squares - n) / 2 - usual) / spread

        classes = _numbers(
            _neighbours(F.split(F.translate(value, DIGITS + LOWER + UPPER, "0" * 10 + "a" * 26 + "A" * 26), "")),
            changed=CHANGES, alike=ALIKE, letters=LETTERS,
        )
        common = _numbers(_neighbours(F.split(F.lower(value), "")), common=COMMON_PAIRS)["common"]
        unlike = even + _let(
            classes, lambda c: _excess(common, c["letters"], USUAL_COMMON) - _excess(c["changed"], c["alike"] + c["changed"], USUAL_CHANGES)
        )

        def order(t: Column) -> Column:
            """The greater of the normal scores of runs and of serial correlation."""
            mean_runs = 2 * t["above"] * (n - t["above"]) / n
            runs = (t["changes"] - mean_runs) / F.sqrt(F.greatest(mean_runs * (mean_runs - 1) / (n - 1), F.lit(0.01)))
            mean = t["sum"] / n
            variance = t["squares"] - t["sum"] * mean
            products = t["products"] - mean * (2 * t["sum"] - t["first"] - t["last"]) + (n - 1) * mean * mean
            return F.greatest(F.abs(runs), F.abs(products / F.greatest(variance, F.lit(0.01)) * F.sqrt(n)))

        def add(t: Column, x: Column) -> Column:
            high, other = (x > size / 2).cast("double"), (t["last"] > size / 2).cast("double")
            return F.struct(
                F.coalesce(t["first"], x).alias("first"), x.alias("last"), (t["sum"] + x).alias("sum"), (t["squares"] + x * x).alias("squares"),
                (t["products"] + F.coalesce(t["last"] * x, F.lit(0.0))).alias("products"), (t["above"] + high).alias("above"),
                (t["changes"] + F.coalesce(F.abs(high - other), F.lit(0.0))).alias("changes"),
            )

        nothing, zero = F.lit(None).cast("double"), F.lit(0.0)
        start = F.struct(
            nothing.alias("first"), nothing.alias("last"), *(zero.alias(c) for c in ("sum", "squares", "products", "above", "changes"))
        )
        ordered = 2 * _below(-F.aggregate(places, start, add, order)) * 2 < ORDERED_P
        power = F.floor(F.least(-10 * F.log10(F.greatest(_below(unlike / 3**0.5), F.lit(10.0**-LEAST_POWER))), F.lit(10.0 * LEAST_POWER)))
        return F.when(ordered, F.lit(-1)).otherwise(power.cast("int"))

    power = _let(encoding, measure)
    return F.struct(*(span[k] for k in ("start", "end", "kind", "secret")), power.alias(name))


def _candidates(text: Column) -> Column:
    """Strings that may be random, each tested."""
    mixed = F.filter(
        _matches(text, CANDIDATE, 0, RANDOM),
        lambda s: s["secret"].rlike("[0-9]") & s["secret"].rlike("[A-Za-z]") | s["secret"].rlike("[a-z][A-Z]+[a-z]"),
    )
    return F.transform(mixed, lambda s: _tested(s, "power"))


def _shape(text: Column, kind: str) -> Column:
    pattern, group, least = SHAPES[kind]
    return F.filter(_matches(text, pattern, group, kind), lambda s: F.length(s["secret"]) >= least)


def _base(text: Column) -> Column:
    return F.concat(*(_shape(text, kind) for kind in SHAPES))


def _band(span: Column) -> Column:
    length = F.length(span["secret"])
    return sum(((length >= least).cast("int") for least in BANDS[1:]), F.lit(0))


def _thresholds(candidates: DataFrame) -> list[int]:
    """The least ``power`` to report in each band; ``candidates`` has the column ``random``."""
    each = candidates.select(F.explode("random").alias("s"))
    counts = each.groupBy(_band(F.col("s")).alias("band"), F.col("s.power").alias("power")).count().collect()  # one row a step
    found = []
    for band in range(len(BANDS)):
        steps = sorted(((power, n) for b, power, n in counts if b == band), reverse=True)
        total, so_far, least = sum(n for _, n in steps), 0, 10 * LEAST_POWER + 1
        for power, n in steps:
            so_far += n
            if power >= 0 and 10 ** (-power / 10) * total <= FALSE_SHARE * so_far:
                least = power
        found.append(least)
    return found


def _spans(base: Column, random: Column, thresholds: list[int]) -> Column:
    """All findings by start, then kind."""
    least = F.array(*(F.lit(t) for t in thresholds))
    chosen = F.filter(random, lambda s: s["power"] >= least[_band(s)])
    plain = F.transform(chosen, lambda s: F.struct(*(s[k] for k in ("start", "end", "kind", "secret"))))
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(
        F.concat(base, plain), lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("kind"), s.alias("span"))
    )
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def find_secrets(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id, spans`` of every row; a span has ``start, end, kind`` and the ``secret`` itself, which ends it."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = stored(docs.select(F.col(id_column).alias("id"), _base(text).alias("base"), _candidates(text).alias("random")), "secrets")
    return found.select("id", _spans(F.col("base"), F.col("random"), _thresholds(found)).alias("spans"))


def _marked(text: Column, spans: Column, mark: str) -> Column:
    """A text with ``mark`` for the secret of each span; spans may overlap."""

    def cut(whole: Column, reached: Column) -> Column:
        """``whole`` has four bytes for each character, so that any part of it is found at once."""

        def part(start: Column, end: Column) -> Column:
            return F.decode(F.substring(whole, 4 * start + 1, 4 * (end - start)), "UTF-32")

        def mark_one(span: Column, done: Column) -> Column:
            start = F.greatest(span["end"] - F.length(span["secret"]), done)
            return F.when(span["end"] > done, F.concat(part(done, start), F.lit(mark))).otherwise(F.lit(""))

        marked = F.zip_with(spans, F.slice(reached, F.lit(1), F.size(spans)), mark_one)
        rest = F.transform(F.slice(reached, -1, 1), lambda done: part(done, F.length(text)))
        return F.array_join(F.concat(marked, rest), "")

    reached = F.concat(F.array(F.lit(0)), _running(F.transform(spans, lambda s: s["end"]), F.greatest))
    return _let(F.encode(text, "UTF-32"), lambda whole: _let(reached, lambda before: cut(whole, before)))


def redact(docs: DataFrame, text_column: str, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; all else is as it was."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    thresholds = _thresholds(docs.select(_candidates(text).alias("random")))

    row = docs.select(F.struct("*").alias("row"), text.alias("text"))
    row = row.select("row", "text", _spans(_base(F.col("text")), _candidates(F.col("text")), thresholds).alias("spans"))
    new = F.when(F.size("spans") == 0, F.col("row")[text_column]).otherwise(_marked(F.col("text"), F.col("spans"), mark))
    return row.select(*(new.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))
