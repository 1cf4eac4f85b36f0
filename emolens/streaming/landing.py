"""Streams over the landing folder of the collection service.

A landing folder receives one Parquet file set per table and run (``post_batches*.parquet``,
``comment_batches*.parquet``) with columns ``batch_id, fetched_at, record``.  Each of these names is a
file or a folder of files.  The records of a run may be spread over files that are read at different times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emolens.functions import text as T
from emolens.operators import corpus as C
from emolens.operators import incremental as I
from emolens.operators import sentiment as S
from emolens.sources import records as RC
from emolens.sources.schemas import LANDED
from emolens.streaming.sinks import changelog_writer, read_latest


def landing_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Read one landed table of ``folder`` as a stream of new files."""
    r = spark.readStream.schema(LANDED)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _run(query_builder, checkpoint: str, available_now: bool = True):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


# ---- the refresh as a stream ----------------------------------------------------------------

#: Landed records in the order of their arrival: step ``2 n`` is micro-batch ``n``, and step ``2 n + 1`` the
#: end of a run after it.
ARRIVED = StructType([StructField("kind", StringType()), *LANDED.fields, StructField("step", LongType())])
#: The step at which a batch was found complete; what arrives later is late.
COMPLETE = StructType([StructField("batch_id", LongType()), StructField("step", LongType())])


def _arrived(wh: I.Warehouse) -> DataFrame:
    return wh.store.read("landed_records", ARRIVED)


def load_complete_batches(wh: I.Warehouse, step: int, ended: bool = False) -> None:
    """Load the batches that are complete at ``step``, each with the records that had arrived by then.

    A batch is complete once posts and comments of later batches have arrived, or when the run has
    ``ended`` because nothing more was there to read.  Which batches these are is written down before
    they are loaded, so that a stopped run loads the same records when it starts again.
    """
    arrived = _arrived(wh).where(F.col("step") <= step)
    complete = wh.store.read("complete_batches", COMPLETE).where(F.col("step") < step)
    new = I.landed_batches(arrived).join(complete, "batch_id", "left_anti")
    if not ended:
        newest = arrived.groupBy("kind").agg(F.max("batch_id").alias("newest")).agg(F.count("*"), F.min("newest")).first()
        new = new.where(F.col("batch_id") < F.lit(newest[1])) if newest[0] == 2 else new.limit(0)
    wh.store.write_partitions(new.withColumn("step", F.lit(step).cast("long")), "complete_batches", ["step"])

    complete = wh.store.read("complete_batches", COMPLETE)
    todo = I.pending_batches(wh, complete.select("batch_id")) + I.unfinished_batches(wh)
    if todo:
        due = I.of_batches(complete, todo).withColumnRenamed("step", "complete_at")
        records = arrived.join(F.broadcast(due), "batch_id").where("step <= complete_at")
        names = [f.name for f in LANDED.fields]
        I.refresh_all(wh, *(records.where(F.col("kind") == kind).select(names) for kind in ("post", "comment")))


def refresh_batch_writer(wh: I.Warehouse):
    """``foreachBatch`` function: keep the arrived records and load the batches that are complete.

    Records of a batch that is complete already are staged with it and listed in ``late_records``.  Each
    step replaces what an earlier attempt at it wrote, so a retried micro-batch changes nothing.
    """

    def process(df: DataFrame, epoch_id: int) -> None:
        step = 2 * epoch_id
        wh.store.write_partitions(df.withColumn("step", F.lit(step).cast("long")), "landed_records", ["step"])
        load_complete_batches(wh, step)
        complete = wh.store.read("complete_batches", COMPLETE).where(F.col("step") < step).select("batch_id")
        late = _arrived(wh).where(F.col("step") == step).join(complete, "batch_id", "left_semi")
        wh.store.write_partitions(late, "late_records", ["step"])
        again = wh.store.read("late_records", ARRIVED).where(F.col("step") == step).select("kind", "batch_id").distinct()
        records = _arrived(wh).join(again, ["kind", "batch_id"], "left_semi").select("kind", *[f.name for f in LANDED.fields])
        wh.stage_posts(records.where("kind = 'post'").drop("kind"))
        wh.ingest_comments(records.where("kind = 'comment'").drop("kind"))

    return process


def late_records(wh: I.Warehouse) -> DataFrame:
    """Landed records that arrived after their batch was loaded: ``kind, batch_id, fetched_at, record, step``."""
    return wh.store.read("late_records", ARRIVED)


def ingest_stream(spark: SparkSession, landing: str, wh: I.Warehouse, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True):
    """Run the scheduled refresh as a stream over the landing folder; returns the query.

    With ``available_now`` the run ends when all files are read, and loads what is left then."""
    posts = landing_stream(spark, landing, "post_batches", max_files).withColumn("kind", F.lit("post"))
    comments = landing_stream(spark, landing, "comment_batches", max_files).withColumn("kind", F.lit("comment"))
    stream = posts.unionByName(comments)
    query = _run(stream.writeStream.foreachBatch(refresh_batch_writer(wh)), checkpoint, available_now)
    if available_now:
        last = _arrived(wh).agg(F.max("step")).first()[0]
        if last is not None:
            load_complete_batches(wh, last + 1, ended=True)
    return query


# ---- running aggregates ---------------------------------------------------------------------


def comment_emoji_counts(valid_comments: DataFrame) -> DataFrame:
    """Per emoji: occurrences and records containing it (the stream's aggregation)."""
    per = valid_comments.select(F.explode(T.term_counts(T.emoji_array("text"))).alias("tc"))
    return per.groupBy(F.col("tc.emoji").alias("emoji")).agg(
        F.sum("tc.n").cast("long").alias("occurrences"), F.count("*").alias("records")
    )


def hourly_emoji_counts(valid_comments: DataFrame) -> DataFrame:
    """Per UTC hour of the comment's own time and emoji: occurrences and records.

    There is no watermark: every valid record counts however late it arrives, so the state
    keeps one small row per (hour, emoji) ever seen.
    """
    per = valid_comments.where(F.col("text").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.window("timestamp", "1 hour").start.alias("window_start"),
        F.explode(T.term_counts(T.emoji_array("text"))).alias("tc"),
    )
    return per.groupBy("window_start", F.col("tc.emoji").alias("emoji")).agg(
        F.sum("tc.n").cast("long").alias("occurrences"), F.count("*").alias("records")
    )


def post_fetches(valid_posts: DataFrame) -> DataFrame:
    """Per post id and batch: its fetch time and number of records (the stream's aggregation)."""
    return valid_posts.where(F.col("id").isNotNull()).groupBy("id", "batch_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.count("*").alias("records")
    )


def post_first_seen(fetches: DataFrame) -> DataFrame:
    """Per post id: first batch, its fetch time, number of batches and of records."""
    return fetches.groupBy("id").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.min_by("fetched_at", "batch_id").alias("first_fetched_at"),
        F.count("*").alias("fetches"),
        F.sum("records").alias("records"),
    )


def comment_sentiment(valid_comments: DataFrame, model: DataFrame) -> DataFrame:
    """Per post: number of comments with emoji and Chinese text, and the sum of their sentiment scores.

    Sums can be continued by later files, which means cannot."""
    texts = C.scorable_texts(valid_comments.where(F.col("postUrl").isNotNull())).select("postUrl", T.han_only("text").alias("han"))
    return S.score_column(texts, model, "han").groupBy("postUrl").agg(
        F.count("*").alias("records"), F.sum("sentiment_score").alias("total")
    )


def comment_times(valid_comments: DataFrame) -> DataFrame:
    """Who wrote which comment under which post and when.

    As a set, these rows grow by each comment once, so the stream needs no state of its own."""
    known = valid_comments.dropna(subset=["postUrl", "id", "timestamp"])
    return known.select("postUrl", "id", "ownerUsername", "timestamp")


def comment_bursts(times: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of comments per post: a comment joins the burst of the one before it if it is at most the gap later.

    ``times`` is a result of :func:`comment_times`.  Comments in the same slot of one gap's length always belong together.  So
    only the first and last time of each slot are put in order, whose number depends on the time a post is
    discussed and not on how many comments it draws.

    Returns ``postUrl, burst_start, burst_end, comments, commenters`` with distinct comment ids and known authors.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    micros = F.unix_micros("timestamp")
    times = times.withColumn("slot", micros - F.pmod(micros, gap))
    slots = times.groupBy("postUrl", "slot").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    in_order = Window.partitionBy("postUrl").orderBy("slot")
    joins = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) <= gap
    starts = slots.withColumn("start", F.when(F.coalesce(joins, F.lit(False)), None).otherwise(F.col("first")))
    bursts = starts.select("postUrl", "slot", F.max("start").over(in_order).alias("burst_start"))
    return (
        times.join(bursts, ["postUrl", "slot"])
        .groupBy("postUrl", "burst_start")
        .agg(
            F.max("timestamp").alias("burst_end"),
            F.count_distinct("id").alias("comments"),
            F.count_distinct("ownerUsername").alias("commenters"),
        )
    )


def maintained(spark: SparkSession, landing: str, aggregate, out_path: str, checkpoint: str,
               max_files: int | None = None, inputs: tuple = ()) -> DataFrame:
    """Bring an aggregate up to date with all files of the landing folder and return it.

    ``aggregate`` is one of :data:`AGGREGATES`, and ``inputs`` what it needs besides the records.  A later run with the same ``checkpoint`` and ``out_path`` reads
    only new files.
    """
    table, ingest, build, keys, report = AGGREGATES[aggregate]
    rows = build(ingest(landing_stream(spark, landing, table, max_files))[0], *inputs)
    _run(rows.writeStream.outputMode("update").foreachBatch(changelog_writer(out_path)), checkpoint)
    return report(read_latest(spark, out_path, keys, rows.schema))


#: By name: landed table, record validation, streaming aggregation, its keys, and the report made from it.
AGGREGATES = {
    "comment_emoji_counts": ("comment_batches", RC.ingest_comments, comment_emoji_counts, ["emoji"], lambda df: df),
    "hourly_emoji_counts": (
        "comment_batches", RC.ingest_comments, hourly_emoji_counts, ["window_start", "emoji"], lambda df: df
    ),
    "post_first_seen": ("post_batches", RC.ingest_posts, post_fetches, ["id", "batch_id"], post_first_seen),
    "comment_times": (
        "comment_batches", RC.ingest_comments, comment_times, ["postUrl", "id", "ownerUsername", "timestamp"], lambda df: df
    ),
    "comment_sentiment": (
        "comment_batches", RC.ingest_comments, comment_sentiment, ["postUrl"],
        lambda df: df.select("postUrl", "records", (F.col("total") / F.col("records")).alias("mean_score")),
    ),
}
