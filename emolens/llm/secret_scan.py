"""Credentials in documents, found by regular expressions behind an index of trigrams.

Most texts hold none, and few need to be searched.  From each expression follow strings of which every match
contains one, hence trigrams that a text must have.  One pass over the documents lists for each shard which of
them have each of these trigrams; intersecting the lists leaves few candidates, and only these are searched with
the expression itself.  A rule without such strings, like a long run of hexadecimal digits, is tried on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.text_arrays import slices
from emolens.llm.workspace import documents, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    shortest: int = 0

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.ignore_case else 0)


#: Secrets that are told by their form alone, or by the name they are assigned to.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: A choice of more strings than this is not followed further.
MOST_STRINGS = 64


def _strings(items: Iterable, closed: list[set[str]], opened: set[str]) -> set[str]:
    """Follow a parsed expression, where ``opened`` are the strings a match may have just before it.

    Sets of strings that cannot be continued go to ``closed``; returns the strings that can.
    """
    for kind, value in items:
        choice: set[str] | None = None
        if kind is syntax.LITERAL:
            choice = {chr(value)}
        elif kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
            choice = {chr(c) for _, c in value}
        elif kind is syntax.SUBPATTERN:
            opened = _strings(value[3], closed, opened)
            continue
        elif kind is syntax.BRANCH:
            choices = [_all_strings(branch) for branch in value[1]]
            choice = None if None in choices else set().union(*choices)
        elif kind is syntax.MAX_REPEAT and value[:2] == (0, 1):
            choice = _all_strings(value[2])
            choice = None if choice is None else choice | {""}
        if choice is None or len(opened) * len(choice) > MOST_STRINGS:
            closed.append(opened)
            opened = {""}
        else:
            opened = {a + b for a in opened for b in choice}
    return opened


def _all_strings(items: Iterable) -> set[str] | None:
    """Every string that an expression matches, if these are few."""
    closed: list[set[str]] = []
    found = _strings(items, closed, {""})
    return None if closed else found


def trigram_query(rule: Rule) -> list[list[list[str]]]:
    """The trigrams of lower-cased texts in which a rule can match: all of some list, from each of the choices.

    Without any choice, every text has to be searched.
    """
    closed: list[set[str]] = []
    closed.append(_strings(_parser.parse(rule.pattern, rule.flags), closed, {""}))
    query = []
    for strings in closed:
        strings = {s.lower() for s in strings}
        shortest = sorted(s for s in strings if not any(other != s and other in s for other in strings))
        if min(map(len, shortest)) >= 3:
            query.append([sorted({s[k : k + 3] for k in range(len(s) - 2)}) for s in shortest])
    return query


# ---- the index ------------------------------------------------------------------------------

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _postings(trigrams: Sequence[str]):
    codes = [int.from_bytes(t.encode("ascii"), "big") for t in trigrams]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.zeros(1 << 24, np.uint16)
        number[codes] = np.arange(1, len(codes) + 1)
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), []
            for first, _, data, offsets in slices(batch.column("text")):
                low = _LOWER[data].astype(np.int32)
                which = number[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
                begins = np.flatnonzero(which)
                doc = np.searchsorted(offsets, begins, "right") - 1
                inside = begins + 3 <= offsets[doc + 1]
                found.append(np.unique((which[begins[inside]].astype(np.int64) - 1) * len(ids) + first + doc[inside]))
            which, doc = np.divmod(np.unique(np.concatenate([np.zeros(0, np.int64), *found])), max(1, len(ids)))
            present, starts = np.unique(which, return_index=True)
            lists = pa.ListArray.from_arrays(pa.array([*starts, len(which)], pa.int32()), pa.array(ids[doc]))
            names = pa.array([trigrams[w] for w in present], pa.string())
            yield pa.RecordBatch.from_arrays([pa.MapArray.from_arrays(pa.array([0, len(names)], pa.int32()), names, lists)], ["postings"])

    return rows


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """For each shard of some thousand documents the ids of those that have each trigram, A to Z counted as a to z.

    Returns one column ``postings``, a map from trigram to ids.
    """
    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        _postings(trigrams), "postings map<string, array<long>>"
    )


def _candidates(query: list[list[list[str]]]) -> Column:
    """Ids that a trigram query selects from the postings of a shard."""

    def ids(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("postings", F.lit(trigram)), F.array().cast("array<long>"))

    return reduce(
        F.array_intersect,
        (reduce(F.array_union, (reduce(F.array_intersect, map(ids, all_of)) for all_of in choice)) for choice in query),
    )


def secret_candidates(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents in which rules with mandatory trigrams can match: ``doc_id, kinds``."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule))}
    if not queries:
        return docs.sparkSession.createDataFrame([], "doc_id long, kinds array<string>")
    trigrams = sorted({t for query in queries.values() for choice in query for all_of in choice for t in all_of})
    index = stored(trigram_index(docs, trigrams), "trigram-index")
    found = F.array(*(F.struct(F.lit(kind).alias("kind"), _candidates(query).alias("ids")) for kind, query in queries.items()))
    return (
        index.select(F.inline(found))
        .select("kind", F.explode("ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


# ---- verification ---------------------------------------------------------------------------


def _searched(rules: Sequence[Rule]):
    everywhere = {rule.kind for rule in rules if not trigram_query(rule)}

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [(rule, re.compile(rule.pattern, rule.flags)) for rule in rules]
        for batch in batches:
            found = []
            for doc_id, text, kinds in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "kinds")), strict=True):
                spans = [
                    (match.start(), number, match.end())
                    for number, (rule, search) in enumerate(searches)
                    if doc_id is None or rule.kind in everywhere or (kinds and rule.kind in kinds)
                    for match in search.finditer(text or "")
                    if len(match[rule.group]) >= rule.shortest
                ]
                found.append([{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in sorted(spans)])
            spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    return rows


def secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find the secrets in every document.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored, whatever their names.  A null text has no
    secrets.  Rows that repeat an id are searched each on its own, and rows without an id with every rule.

    Returns one row per document: ``doc_id, spans``, an array of ``kind, start, end`` in code points with exclusive
    ends, by start and then in the order of the rules.  Matches of one rule do not overlap, those of different rules may.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    candidates = stored(secret_candidates(docs, rules), "secret-candidates")
    return docs.join(candidates, "doc_id", "left").mapInArrow(
        _searched(rules), "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets of all documents; the digest covers assigned secrets, access keys and long numbers."""
    base = ["assign", "access", "hex"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    found = secrets(documents(spark, data_dir))
    return found.select(
        "doc_id",
        *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
