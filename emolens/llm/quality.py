"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few statistics of its words and characters, transformed so that they are spread
about evenly.  Good and bad texts are each described by the mean and covariance of these; covariances
are shrunk towards their diagonal, since there are few bad examples.  The score is the probability of
a good text that the difference of the two log densities gives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.text_arrays import slices, word_hashes, word_starts
from emolens.llm.workspace import documents, stored
from emolens.sources.tables import table_path

FEATURES = (
    "words",
    "distinct words",
    "words equal to the one before",
    "mean length of words",
    "words without letters",
    "capital letters",
    "exclamation marks",
    "symbols",
    "sentence marks",
    "line ends",
)


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _bytes_in("abcdefghijklmnopqrstuvwxyz")
_LETTER[128:] = True
_SHOUT, _LINE, _SENTENCE = _bytes_in("!"), _bytes_in("\n"), _bytes_in(".,;:?")
#: Without the signs of addresses, links and phone numbers, which good texts have too.
_SYMBOL = _bytes_in("#$%&*<>[\\]^`{|}~")
#: Words and characters that each share counts besides its own, so that a few words prove little.
_MORE_WORDS, _MORE_CHARACTERS = 20, 100


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a slice; a text without words has zeros only."""
    starts = word_starts(data, offsets)
    hashes, bounds = word_hashes(data, starts), np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))

    def summed(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends])

    ranked = np.lexsort((hashes, owner))
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[ranked][1:] != hashes[ranked][:-1]) | (owner[1:] != owner[:-1])
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    letters = np.append(0, np.cumsum(_LETTER[data], dtype=np.int64))
    marks = np.append(0, np.cumsum(data > 32, dtype=np.int64))
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    lengths = marks[ends] - marks[starts]

    words = np.diff(bounds)
    per_word = 1 / (words + _MORE_WORDS)
    characters = summed(data > 32, offsets) + _MORE_CHARACTERS
    of_letters = summed(_LETTER[data], offsets) + _MORE_CHARACTERS
    table = np.stack(
        [
            np.log1p(words) / 4,
            np.log1p(summed(fresh, bounds)) / 4,
            np.sqrt(summed(repeats, bounds) * per_word),
            np.log1p((summed(lengths, bounds) + 5 * _MORE_WORDS) * per_word),
            np.sqrt(summed(letters[ends] == letters[starts], bounds) * per_word),
            np.sqrt(summed(_UPPER[data], offsets) / of_letters),
            np.sqrt(summed(_SHOUT[data], offsets) / characters),
            np.sqrt(summed(_SYMBOL[data], offsets) / characters),
            np.sqrt(summed(_SENTENCE[data], offsets) / characters),
            np.sqrt(summed(_LINE[data], offsets) * per_word),
        ],
        axis=1,
    )
    table[words == 0] = 0
    return table


def _list_column(table: np.ndarray) -> pa.ListArray:
    ends = np.arange(0, table.size + 1, table.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(table.reshape(-1)))


def _with_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), _list_column(text_statistics(data, offsets))],
                ["doc_id", "statistics"],
            )


@dataclass(frozen=True)
class Discriminant:
    """Per class, bad then good: log prior, mean, inverse Cholesky factor and its log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row."""
        bad, good = (
            prior + log_det - 0.5 * np.square((table - mean) @ factor.T).sum(axis=1)
            for prior, mean, factor, log_det in self.classes
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fitted(examples: DataFrame, shrinkage: float = 0.1) -> Discriminant | float:
    """Fit the discriminant to ``examples (statistics, quality)``.

    Only sums over all examples reach the driver.  If a class has no examples there is nothing to tell
    apart, and the share of good ones is returned instead: 0, 1, or 0.5 without any example.
    """
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    x = [F.col("statistics")[i] for i in range(size)]
    sums = {
        r["quality"]: r
        for r in examples.where("quality in (0, 1)")
        .groupBy("quality")
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(x[i]) for i in range(size)]).alias("sums"),
            F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
        )
        .collect()
    }
    if len(sums) < 2:
        return float(next(iter(sums), 0.5))
    moments = {}
    for label, r in sums.items():
        mean, covariance = np.array(r["sums"]) / r["n"], np.zeros((size, size))
        for (i, j), total in zip(pairs, r["products"], strict=True):
            covariance[i, j] = covariance[j, i] = total / r["n"] - mean[i] * mean[j]
        moments[label] = r["n"], mean, covariance
    total = sum(n for n, _, _ in moments.values())
    pooled = sum(n * np.diag(c) for n, _, c in moments.values()) / total
    classes = []
    for label in (0, 1):
        n, mean, covariance = moments[label]
        diagonal = np.diag(0.5 * np.diag(covariance) + 0.5 * pooled + 1e-6)
        factor = np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal))
        classes.append((math.log(n / total), mean, factor, float(np.log(np.diag(factor)).sum())))
    return Discriminant(tuple(classes))


def _scored(model: Discriminant | float):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.column("statistics").flatten().to_numpy().reshape(-1, len(FEATURES))
            scores = np.full(len(table), model) if isinstance(model, float) else model.scores(table)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return rows


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels (doc_id, quality)`` and score every document of ``docs (doc_id, text)``.

    Other columns are ignored.  Null and blank texts are scored like any other, from statistics that
    are all 0.  Labels other than 0 and 1 and labels without a document are left out.  Rows with a null
    ``doc_id`` are scored but teach nothing; repeated rows are scored each.

    Returns ``doc_id, score``, from 0 to 1, higher for a better text.
    """
    table = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _with_statistics, "doc_id long, statistics array<double>"
        ),
        "text-statistics",
    )
    model = fitted(table.join(labels.select("doc_id", "quality"), "doc_id"))
    return table.mapInArrow(_scored(model), "doc_id long, score double")


def held_out() -> F.Column:
    """A fifth of all documents, from which nothing is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Quality of every document, learnt from the labels of those that are not held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality_scores(documents(spark, data_dir), labels.where(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )
