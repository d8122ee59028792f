"""Column expressions: domain validity and the comparison keys of each attribute.

Keys only decide which candidate values agree; merged records always carry an
original value.  All functions return Spark ``Column`` expressions, so they run
inside the JVM with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of a valid link key (host name): zero or more dot-terminated labels,
# then an ending.  Matched against the whole, untrimmed, case-sensitive value.
DOMAIN_PATTERN = (
    r"(?:(?:(?:xn--|_)[a-z0-9-]{0,61}[a-z0-9]|[a-z0-9](?:[a-z0-9-]{0,60}[a-z0-9])?)\.)*"
    r"(?:xn--)?(?:[a-z0-9][a-z0-9-]{0,60}|[a-z0-9-]{1,30}\.[a-z]{2,})"
)
# \A and \z anchor the whole value; "$" would also accept a trailing newline.
_DOMAIN_ANCHORED = r"\A" + DOMAIN_PATTERN + r"\z"

# Words that do not distinguish company names.
NAME_STOP_WORDS = ("ltd", "limited", "and", "inc", "incorporation", "company", "co", "gmbh")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_domain(c: str | Column) -> Column:
    """True when the key is non-null and fully matches the domain grammar.

    Written as ``IS NOT NULL AND RLIKE`` (false, never null, for a null key) so
    that Catalyst pushes ``IsNotNull`` into the Parquet scan.
    """
    c = _col(c)
    return c.isNotNull() & c.rlike(_DOMAIN_ANCHORED)


def jtrim(c: str | Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (control chars and space)."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_keep_inner(c: str | Column, sep_regex: str, sep_run_at_end: str) -> Column:
    """Split at a separator, dropping trailing empty pieces.

    ``""`` gives one empty piece; a value made only of separators gives none.
    ``sep_run_at_end`` matches a run of separators at the end of the value.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, sep_run_at_end, "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_regex, -1))
    )


def name_pieces(c: str | Column) -> Column:
    """The name split at each single space, trailing empty pieces dropped."""
    return split_keep_inner(c, " ", r" +\z")


def name_key(c: str | Column, drop_empty: bool = False) -> Column:
    """Word-set key of a company name, as a sorted array of distinct words.

    Each piece keeps only ASCII letters, digits and underscore and is
    lower-cased; stop words are dropped.  The empty piece stays in the set
    unless ``drop_empty``; an empty set never votes.
    """
    words = F.transform(
        name_pieces(c), lambda p: F.lower(F.regexp_replace(p, r"[^A-Za-z0-9_]", ""))
    )
    stop = list(NAME_STOP_WORDS) + ([""] if drop_empty else [])
    kept = F.array_except(words, F.array(*[F.lit(w) for w in stop]))
    return F.array_sort(kept)


def category_tokens(c: str | Column) -> Column:
    """Pipe-separated tokens of a category value, exact repeats removed, order kept."""
    return F.array_distinct(split_keep_inner(c, r"\|", r"\|+\z"))


def category_key(c: str | Column) -> Column:
    """Comparison key of one category token: lower-cased, then trimmed."""
    return jtrim(F.lower(_col(c)))


def phone_key(c: str | Column) -> Column:
    """ASCII digits of a phone value, in order; ``""`` when there are none."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def location_key(country: str | Column) -> Column:
    """Comparison key of a (country, region) pair: the lower-cased, trimmed country."""
    return jtrim(F.lower(_col(country)))


def phone_shape(c: str | Column) -> Column:
    """A phone value with every ASCII digit replaced by ``9``."""
    return F.regexp_replace(_col(c), r"[0-9]", "9")
