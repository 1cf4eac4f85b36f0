"""Scalar parsing of scraped values: follower counts, ranks, timestamps, category slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing ASCII whitespace, newlines included (Spark's trim() strips spaces only).
_EDGE_SPACE = r"^\s+|\s+$"
# A follower count: digits, optional decimals, optional upper-case K or M.
FOLLOWER_PATTERN = r"^[0-9]+(\.[0-9]+)?[KM]?$"
# An ISO-8601 instant with 'Z' or a numeric offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing whitespace, newlines included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def follower_count(text, million: float = 1e6) -> Column:
    """Follower text such as ``950``, ``32.3K`` or ``1.2M`` as a double; anything else null.

    The number is read as a decimal before scaling, so ``32.3K`` is exactly 32,300.
    """
    t = strip_space(text)
    ok = t.rlike(FOLLOWER_PATTERN)
    digits = F.regexp_replace(t, "[KM]$", "")
    num = digits.try_cast("decimal(30,10)")
    scale = (
        F.when(t.endswith("K"), F.lit(1000).cast("decimal(30,10)"))
        .when(t.endswith("M"), F.lit(million).cast("decimal(30,10)"))
        .otherwise(F.lit(1).cast("decimal(30,10)"))
    )
    return F.when(ok, F.try_multiply(num, scale).cast("double"))


def rank_number(text) -> Column:
    """Rank text as an integer when it is only digits after trimming, else null."""
    t = strip_space(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def iso_instant(text) -> Column:
    """ISO-8601 instant text (``...Z``, ``...+08:00`` or ``...+0800``, seconds optional) as a UTC timestamp; anything else null."""
    t = _col(text)
    with_seconds = F.regexp_replace(t, "(T[0-9]{2}:[0-9]{2})([Z+-])", "$1:00$2")
    return F.when(t.rlike(ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))


def category_slug(name) -> Column:
    """URL slug of a category: ``All Categories`` gives ``all``; otherwise lower-case, each
    space, ``&`` and ``/`` becomes ``-``, then ``---`` becomes ``-`` in one left-to-right pass."""
    n = _col(name)
    dashed = F.translate(F.lower(n), " &/", "---")
    return F.when(n == "All Categories", F.lit("all")).otherwise(F.replace(dashed, F.lit("---"), F.lit("-")))


def category_link(slug, prefix: str, suffix: str) -> Column:
    """The ranking page URL of a category slug."""
    return F.concat(F.lit(prefix), _col(slug), F.lit(suffix))
