"""Licences found by the digests of canonical texts.

The same licence is written with other capitals, line breaks, punctuation and spellings, and under the
copyright line of another holder.  All that is evened out before a text is hashed, so one join with the
digests of known licences finds every variant.  Looked up are the text as a whole and each of its lines,
which finds both licence files and documents that carry a licence notice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.license_texts import FULL_TEXT_DIGESTS, KNOWN_LICENSES
from emolens.llm.workspace import documents

#: A line that names a copyright holder, not one that speaks of copyright.
COPYRIGHT_LINE = (
    r"^[^a-z0-9©]*((copyright|copr\.?)\s*(\(c\)|©|&copy;|[0-9]{4}|[\[{<](yyyy|year)[\]}>])|\(c\)\s*[0-9]{4}|©|all rights reserved)"
)
#: Where a notice starts that follows a copyright statement on the same line.
NOTICE_START = (
    r"\b(((this|the)\s+([a-z]+\s+){1,3}(is|are)\s+)?(licen[cs]ed|released|distributed|available)\s+under"
    r"|permission\s+(is\s+hereby\s+granted|to\s+use)|redistribution\s+and\s+use)\b"
)
#: Spellings that mean the same, as patterns of whole words after punctuation is gone.
EQUAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "organisation": "organization",
    "whilst": "while",
    "wilful": "willful",
    "v2": "version 2",
    "v3": "version 3",
    "https": "http",
}


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, with single spaces for all that is no letter or digit.

    Copyright statements and lines without letters or digits are left out; a null text has none.
    """
    any_spelling = r"\b(" + "|".join(EQUAL_SPELLINGS) + r")\b"

    def canonical(line: Column) -> Column:
        plain = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
        even = reduce(lambda t, pair: F.regexp_replace(t, rf"\b{pair[0]}\b", pair[1]), EQUAL_SPELLINGS.items(), plain)
        return F.when(plain.rlike(any_spelling), even).otherwise(plain)

    lines = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\r?\n")
    statement = F.lit(rf"(?s){COPYRIGHT_LINE}.*?(?={NOTICE_START}|\z)")
    return F.filter(F.transform(F.transform(lines, lambda x: F.regexp_replace(x, statement, F.lit(""))), canonical), lambda x: x != "")


def text_digest(lines: Column) -> Column:
    """Digest of canonical lines as one text, whatever its line breaks."""
    return F.sha2(F.array_join(lines, " "), 256)


def found_licenses(
    docs: DataFrame,
    known: Sequence[tuple[str, str]] = tuple(KNOWN_LICENSES),
    digests: Sequence[tuple[str, str]] = tuple(FULL_TEXT_DIGESTS),
) -> DataFrame:
    """Look up documents, and their lines, among ``known`` licences ``(identifier, text)``.

    Licences too long to be given as text are known by ``digests`` ``(identifier, digest)`` of their canonical lines.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and blank texts have no licence.
    Rows with a null ``doc_id`` have none either; rows that repeat a ``doc_id`` share what is found in any.

    Returns every row's ``doc_id, license`` (that the whole text is, or null), ``licenses`` (all that are
    found, ascending) and ``notices`` (the number of lines that are one).
    """
    docs = docs.select("doc_id", "text")
    texts = docs.sparkSession.createDataFrame(list(known), "license string, known string")
    texts = texts.select("license", text_digest(canonical_lines(F.col("known"))).alias("digest"))
    texts = texts.union(docs.sparkSession.createDataFrame(list(digests), "license string, digest string")).distinct()
    lines = docs.where("doc_id is not null").select("doc_id", canonical_lines(F.col("text")).alias("lines")).where("size(lines) > 0")
    passages = lines.select(
        "doc_id",
        F.inline(
            F.concat(
                F.array(F.struct(text_digest(F.col("lines")).alias("digest"), F.lit(True).alias("whole"))),
                F.transform("lines", lambda x: F.struct(F.sha2(x, 256).alias("digest"), F.lit(False).alias("whole"))),
            )
        ),
    )
    # The known texts are given by the caller, one row each, however many documents there are.
    found = (
        passages.join(F.broadcast(texts), "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.count_if(~F.col("whole")).alias("notices"),
        )
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        "license",
        F.coalesce("licenses", F.expr("cast(array() as array<string>)")).alias("licenses"),
        F.coalesce("notices", F.lit(0)).alias("notices"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents."""
    return found_licenses(documents(spark, data_dir))
