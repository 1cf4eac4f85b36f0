"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emolens.operators import corpus as C
from emolens.session import apply_job_settings, ensure_checkpoint_dir, new_run_dir
from emolens.sources.tables import TableStore, read_table


def prepare(spark: SparkSession) -> None:
    apply_job_settings(spark)
    ensure_checkpoint_dir(spark)


def store_for(spark: SparkSession, job: str, store: TableStore | None) -> TableStore:
    return store if store is not None else TableStore(spark, new_run_dir(spark, job))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text corpus built from the stored posts and comments (lazy)."""
    return C.text_corpus(*_posts_and_comments(spark, data_dir))


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the corpus without their ids (lazy)."""
    return C.unnumbered_texts(*_posts_and_comments(spark, data_dir))


def _posts_and_comments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    posts = read_table(spark, data_dir, "posts", ["id", "caption", "url", "timestamp", "ownerUsername"])
    return posts, read_table(spark, data_dir, "comments", ["id", "text", "postUrl", "timestamp"])


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_texts")


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emoji_names")
