"""Text columns: emoji extraction and the emoji/Han filters.

All of these are native regex expressions, so they run inside whole-stage code generation
with no Python on the text path.  A null text gives null everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emolens.functions.emoji_set import ANY_CODE_POINT, EMOJI_CLASS, HAN_CLASS, NOT_EMOJI_OR_HAN, NOT_HAN_CLASS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def emoji_array(text) -> Column:
    """The emoji code points of ``text`` in order, repeats kept (array of strings)."""
    return F.regexp_extract_all(_col(text), F.lit(EMOJI_CLASS), 0)


def emojis_string(text) -> Column:
    """The emoji of ``text`` concatenated in order (``emojis``)."""
    return F.array_join(emoji_array(text), "")


def clean_text(text) -> Column:
    """Only the emoji and U+4E00..U+9FA5 characters of ``text``, in order (``text_cleaned``)."""
    return F.regexp_replace(_col(text), NOT_EMOJI_OR_HAN, "")


def han_only(text) -> Column:
    """Only the U+4E00..U+9FA5 characters of ``text`` (``text_only``)."""
    return F.regexp_replace(_col(text), f"{NOT_HAN_CLASS}+", "")


def han_chars(text) -> Column:
    """The U+4E00..U+9FA5 characters of ``text`` as an array, repeats kept (model tokens)."""
    return F.regexp_extract_all(_col(text), F.lit(HAN_CLASS), 0)


def han_pairs(text) -> Column:
    """Every two neighbouring U+4E00..U+9FA5 characters of ``text``, overlapping ones included."""
    return F.regexp_extract_all(_col(text), F.lit(f"(?=({HAN_CLASS}{{2}}))"), 1)


def code_points(text) -> Column:
    """Every code point of ``text`` as an array of one-character strings."""
    return F.regexp_extract_all(_col(text), F.lit(ANY_CODE_POINT), 0)


def unique_emojis(emojis) -> Column:
    """The distinct emoji of an emoji array, sorted by code point."""
    return F.array_sort(F.array_distinct(_col(emojis)))


def term_counts(emojis) -> Column:
    """``array<struct<emoji, n>>``: each distinct emoji of an array with its number of
    occurrences, computed inside the row so that counting needs no shuffle."""
    arr = _col(emojis)
    return F.transform(
        F.array_distinct(arr),
        lambda e: F.struct(e.alias("emoji"), F.size(F.filter(arr, lambda x: x == e)).cast("long").alias("n")),
    )


def itemset_label(items) -> Column:
    """An emoji set as a string: code point order, joined by ``", "``."""
    return F.array_join(F.array_sort(_col(items)), ", ")


def is_blank(c) -> Column:
    """True when a string column is null or empty."""
    c = _col(c)
    return c.isNull() | (c == "")
