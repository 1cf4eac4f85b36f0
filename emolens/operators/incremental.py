"""Incremental loads of posts and comments from landed refresh batches, with an audit log.

Storage protocol (one :class:`Warehouse` = one :class:`TableStore`):

* ``posts`` and ``comments`` are partitioned by ``load_id``.  The initial snapshot is load
  ``seed``; the posts appended for batch B are load ``post-B``, its comments ``comment-B``.
  A load writes only its own partition with dynamic partition overwrite, so a retried or
  re-run load replaces its rows and never duplicates them.  A refresh of many batches writes their loads
  into the partition of the first one, with the load of each row in ``batch_load``; the log tells
  where a load is stored.  So there are as many partitions as runs, however many batches a run catches up with.
* ``staged_posts``, ``staged_comments``, ``ingested_comments`` and the quarantine tables hold their rows by
  ``batch_id``, in one partition per staging.  Of each batch, the last staging counts: restaging a batch
  replaces that batch in all of them, and nothing else.  A batch without rows for one of them leaves a row
  there that is null but for ``batch_id``.
* ``ingest_log`` gets one row per finished load, written last.  A load whose log row exists is
  done: running it again writes nothing.  Readers of posts and comments see the seed and logged
  loads only, so a half-written attempt shows nowhere and never leaks into "before" figures.
* ``replayed_urls`` keeps what each replay was asked to load; the comments of these posts are still to
  be loaded after the replay.

Batches are processed in ascending ``batch_id``, posts before comments, because each batch's
choice of new rows depends on what the previous batches stored; that loop is over batches
(one per scheduled run), never over rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from emolens.session import ensure_checkpoint_dir
from emolens.sources import records as RC
from emolens.sources.schemas import (
    COMMENT_COLUMNS,
    COMMENTS,
    INGEST_LOG,
    INGESTED_COMMENTS,
    LANDED,
    POST_COLUMNS,
    POSTS,
    STAGED_COMMENTS,
    STAGED_POSTS,
)
from emolens.sources.tables import LOAD_COL, SEED, TableStore, read_table


def post_load_id(batch_id: int) -> str:
    return f"post-{batch_id:012d}"


def comment_load_id(batch_id: int) -> str:
    return f"comment-{batch_id:012d}"


#: Replays of a batch are loads named ``replay-<batch>-<number>``.
REPLAY = "replay-"


def replay_load_prefix(batch_id: int) -> str:
    return f"{REPLAY}{batch_id:012d}-"


#: The stored log: the audit columns, the posts high-water mark after a post load (null for
#: comment loads), and the load.  Counts and marks of later loads are derived from it, so no load
#: has to scan the stored tables to learn what is there.
LOG_WITH_LOAD = StructType(
    INGEST_LOG.fields + [StructField("high_water", TimestampType()), StructField(LOAD_COL, StringType())]
)

#: Log rows lie in one partition per run of the refresh, named after its first load.
RUN_COL = "run"
#: The partition of posts or comments that holds a load; null if it is the load's own.
STORED_IN = "stored_in"
STORED_LOG = StructType(LOG_WITH_LOAD.fields + [StructField(STORED_IN, StringType()), StructField(RUN_COL, StringType())])

#: The load of a row in a partition that several loads share; null elsewhere.
BATCH_LOAD = "batch_load"

#: The number of the staging that wrote a row.
STAGING = "staging"

#: The posts that a replay was asked to load.
REPLAYED_URLS = StructType([StructField("url", StringType())])

#: What the seed holds: row counts of posts and comments, the posts high-water mark, and the
#: data folder whose tables are the seed when it was attached rather than copied.
SEED_SUMMARY = StructType(
    [
        StructField("posts", LongType()),
        StructField("comments", LongType()),
        StructField("high_water", TimestampType()),
        StructField("base_dir", StringType()),
    ]
)


class Warehouse:
    """The pipeline's stored tables in one :class:`TableStore`."""

    def __init__(self, store: TableStore, posts: str = "posts", comments: str = "comments"):
        """``posts`` and ``comments`` are the names of the two tables in the store."""
        self.store = store
        self.posts_table, self.comments_table = posts, comments
        self.spark: SparkSession = store.spark
        ensure_checkpoint_dir(self.spark)
        self._base_dir: str | None = None
        self._base_known = False

    # ---- stored tables ------------------------------------------------------------------
    def seed(self, posts: DataFrame, comments: DataFrame) -> None:
        """Write a copy of the initial posts and comments (load ``seed``) and its summary."""
        self.replace(posts=posts, comments=comments)

    def replace(self, posts: DataFrame | None = None, comments: DataFrame | None = None) -> None:
        """Replace whole tables; what is stored then is the seed that later loads start from."""
        for name, columns, rows in (
            (self.posts_table, POST_COLUMNS, posts), (self.comments_table, COMMENT_COLUMNS, comments)
        ):
            if rows is not None:
                self.store.overwrite(rows.select(*columns), name)
        self.spark.createDataFrame([], STORED_LOG).write.mode("overwrite").parquet(self.store.path("ingest_log"))
        self._base_dir, self._base_known = None, True
        self._write_summary(self.posts(), self.comments(), None)

    def attach(self, data_dir: str) -> None:
        """Use the ``posts`` and ``comments`` tables of ``data_dir`` as the seed, in place.

        Nothing is copied: the warehouse reads those tables beneath its own loads, and every
        append goes to the warehouse's store.  The tables must not change while attached.
        """
        self._write_summary(read_table(self.spark, data_dir, "posts"), read_table(self.spark, data_dir, "comments"),
                            data_dir)

    def _write_summary(self, posts: DataFrame, comments: DataFrame, base_dir: str | None) -> None:
        summary = self.spark.range(1).select(
            posts.agg(F.count("*")).scalar().alias("posts"),
            comments.agg(F.count("*")).scalar().alias("comments"),
            posts.agg(F.max("timestamp")).scalar().alias("high_water"),
            F.lit(base_dir).cast("string").alias("base_dir"),
        )
        self.store.overwrite(summary, "seed_summary")
        self._base_dir, self._base_known = base_dir, True

    def base_dir(self) -> str | None:
        """The attached data folder, or None when the seed was copied (or there is none)."""
        if not self._base_known:
            row = self.store.read("seed_summary", SEED_SUMMARY).select("base_dir").first()
            self._base_dir, self._base_known = (row[0] if row else None), True
        return self._base_dir

    def state(self, next_batch: int, exclude_load: str | None = None) -> tuple[int, int, object]:
        """(posts rows, comments rows, posts high-water mark) over the seed and every logged
        load except ``exclude_load``, read from the seed summary and the log alone.

        Replays of batches after ``next_batch`` do not raise the mark: they ran ahead of it."""
        seed = self.store.read("seed_summary", SEED_SUMMARY).first()
        log = self._stored_log()
        if exclude_load is not None:
            log = log.where(F.col(LOAD_COL) != exclude_load)
        r = log.agg(
            F.sum(F.when(F.col("type") == "post", F.col("newRows"))).alias("p"),
            F.sum(F.when(F.col("type") == "comment", F.col("newRows"))).alias("c"),
            F.max(F.when(~F.col(LOAD_COL).startswith(REPLAY) | (F.col("batch_id") <= next_batch), F.col("high_water"))).alias("m"),
        ).first()
        seed_p, seed_c, seed_m = (seed["posts"], seed["comments"], seed["high_water"]) if seed else (0, 0, None)
        marks = [m for m in (seed_m, r["m"]) if m is not None]
        return int(seed_p + (r["p"] or 0)), int(seed_c + (r["c"] or 0)), (max(marks) if marks else None)

    def posts(self, exclude_load: str | None = None) -> DataFrame:
        """Every stored post: the attached base, if any, and the loads (minus ``exclude_load``)."""
        return self._with_base("posts", self._logged(self.posts_table, POSTS, exclude_load).select(*POST_COLUMNS))

    def comments(self, exclude_load: str | None = None) -> DataFrame:
        """Every stored comment: the attached base, if any, and the loads (minus ``exclude_load``)."""
        return self._with_base("comments", self._logged(self.comments_table, COMMENTS, exclude_load).select(*COMMENT_COLUMNS))

    def loaded(self, table: str, schema: StructType) -> DataFrame:
        """The rows of a table with their load, and the partition that they are stored in."""
        rows = self.store.read_loaded(table, StructType([*schema.fields, StructField(BATCH_LOAD, StringType())]))
        load = F.coalesce(BATCH_LOAD, LOAD_COL).alias(LOAD_COL)
        return rows.select(*[f.name for f in schema.fields], load, F.col(LOAD_COL).alias(STORED_IN))

    def finished_loads(self) -> DataFrame:
        """The seed and every logged load, with the partition that holds it."""
        logged = self._stored_log().select(LOAD_COL, F.coalesce(STORED_IN, LOAD_COL).alias(STORED_IN))
        return logged.union(self.spark.range(1).select(F.lit(SEED), F.lit(SEED)))

    def _logged(self, table: str, schema: StructType, exclude_load: str | None) -> DataFrame:
        """The rows of finished loads.  The log has a few rows per scheduled run, so it is broadcast."""
        rows = self.loaded(table, schema)
        if exclude_load is not None:
            rows = rows.where(F.col(LOAD_COL) != exclude_load)
        return rows.join(F.broadcast(self.finished_loads()), [LOAD_COL, STORED_IN], "left_semi")

    def _with_base(self, name: str, loaded: DataFrame) -> DataFrame:
        base = self.base_dir()
        if base is None:
            return loaded
        return read_table(self.spark, base, name).select(*loaded.columns).unionByName(loaded)

    def _of_load(self, table: str, schema: StructType, load_id: str) -> DataFrame:
        logged = self._stored_log().where(F.col(LOAD_COL) == load_id).select(STORED_IN).first()
        stored_in = (logged and logged[0]) or load_id
        rows = self.loaded(table, schema).where((F.col(STORED_IN) == stored_in) & (F.col(LOAD_COL) == load_id))
        return rows.select(*[f.name for f in schema.fields])

    def posts_of_load(self, load_id: str) -> DataFrame:
        return self._of_load(self.posts_table, POSTS, load_id)

    def comments_of_load(self, load_id: str) -> DataFrame:
        return self._of_load(self.comments_table, COMMENTS, load_id)

    def _stored_log(self) -> DataFrame:
        return self.store.read("ingest_log", STORED_LOG)

    def log(self) -> DataFrame:
        """The audit log: the columns of ``INGEST_LOG`` and the load of each row."""
        return self._stored_log().select(*[f.name for f in INGEST_LOG.fields], LOAD_COL)

    def is_logged(self, load_id: str) -> bool:
        return not self.log().where(F.col(LOAD_COL) == load_id).isEmpty()

    def write_log(self, kind: str, batch_id: int, before: int, new: int, schedule_time, load_id: str,
                  high_water=None) -> None:
        row = [(kind, batch_id, before, new, before + new, schedule_time, high_water, load_id)]
        self.write_logs(self.spark.createDataFrame(row, LOG_WITH_LOAD))

    def write_logs(self, rows: DataFrame, stored_in: str | None = None) -> None:
        """Write the log rows of one run (columns of :data:`LOG_WITH_LOAD`), one per load, as one file.

        ``stored_in`` is the partition that holds the loads if they share one.  A run that was stopped
        before this starts again with the same first load.
        """
        first = F.min(LOAD_COL).over(Window.partitionBy())  # one row per load of the run
        rows = rows.select(*[f.name for f in LOG_WITH_LOAD.fields], F.lit(stored_in).cast("string").alias(STORED_IN))
        rows = rows.withColumn(RUN_COL, first)
        self.store.write_partitions(rows, "ingest_log", [RUN_COL])

    # ---- staging --------------------------------------------------------------------------
    def _validated_writes(self, landed: DataFrame, fields: dict, valid_table: str, bad_table: str,
                          staged: bool) -> None:
        # Kept until both tables are written, so that each record is parsed once.  Only invalid ones are needed as they came.
        checked = RC.check_records(landed, fields).withColumn("record", F.when(~F.col("__ok"), F.col("record")))
        checked = checked.persist(StorageLevel.DISK_ONLY)
        try:
            valid, bad = RC.split_checked(checked, fields)
            if staged:
                valid = valid.withColumn("scheduledDatetime", F.col("fetched_at"))
            batches = checked.select("batch_id").distinct()
            for rows, table in ((valid, valid_table), (bad, bad_table)):
                self.write_staged(rows.unionByName(batches, allowMissingColumns=True), table)
        finally:
            checked.unpersist()

    def write_staged(self, rows: DataFrame, table: str) -> None:
        """Replace exactly the batches present in ``rows``."""
        last = self.store.read(table, StructType([StructField(STAGING, LongType())])).agg(F.max(STAGING)).first()[0]
        # In order, so that a reader of one batch skips most of the others.
        rows = rows.sortWithinPartitions("batch_id").withColumn(STAGING, F.lit((last or 0) + 1).cast("long"))
        self.store.write_partitions(rows, table, [STAGING], rebalance=False)

    def staged(self, table: str, schema: StructType) -> DataFrame:
        """Rows of a table that staging writes: those of each batch's last staging."""
        rows = self.store.read(table, StructType([*schema.fields, StructField(STAGING, LongType())]))
        last = rows.groupBy("batch_id").agg(F.max(STAGING).alias(STAGING))  # one row per scheduled run
        rows = rows.join(F.broadcast(last), ["batch_id", STAGING], "left_semi").where(F.col("fetched_at").isNotNull())
        return rows.select(*[f.name for f in schema.fields])

    def stage_posts(self, landed_posts: DataFrame) -> None:
        """Stage every valid post record by batch (scheduledDatetime = fetched_at) and
        quarantine the invalid ones; replaces exactly the batches present."""
        self._validated_writes(landed_posts, RC.POST_FIELDS, "staged_posts", "quarantine_posts", True)

    def stage_comments(self, landed_comments: DataFrame) -> None:
        """Stage every valid comment record by batch (scheduledDatetime = fetched_at) and
        quarantine the invalid ones; replaces exactly the batches present."""
        self._validated_writes(landed_comments, RC.COMMENT_FIELDS, "staged_comments", "quarantine_comments", True)

    def ingest_comments(self, landed_comments: DataFrame) -> None:
        """Type every valid comment record by batch and quarantine the invalid ones."""
        self._validated_writes(landed_comments, RC.COMMENT_FIELDS, "ingested_comments", "quarantine_comments", False)

    def staged_posts(self, batch_id: int | None = None, up_to: int | None = None) -> DataFrame:
        df = self.staged("staged_posts", STAGED_POSTS)
        if batch_id is not None:
            df = df.where(F.col("batch_id") == batch_id)
        if up_to is not None:
            df = df.where(F.col("batch_id") <= up_to)
        return df

    def ingested_comments(self, batch_id: int) -> DataFrame:
        return self.staged("ingested_comments", INGESTED_COMMENTS).where(F.col("batch_id") == batch_id)


def _count_and_mark(df: DataFrame):
    r = df.agg(F.count("*").alias("n"), F.max("timestamp").alias("m")).first()
    return int(r["n"]), r["m"]


def new_posts_by_time(batch_rows: DataFrame, mark) -> DataFrame:
    """Distinct batch rows strictly later than the high-water mark (any time when the store
    is empty); late, tied and undated rows are not loaded."""
    cand = batch_rows.select(*POST_COLUMNS).distinct().where(F.col("timestamp").isNotNull())
    return cand if mark is None else cand.where(F.col("timestamp") > F.lit(mark))


def new_posts_by_key(batch_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct batch rows whose id is not stored yet, whatever their time."""
    cand = batch_rows.select(*POST_COLUMNS).distinct().where(F.col("id").isNotNull())
    return cand.join(stored.select("id"), "id", "left_anti").select(*POST_COLUMNS)


def post_refresh(wh: Warehouse, batch_id: int, mode: str = "high_water", schedule_time=None) -> DataFrame:
    """Append the new posts of one staged batch and log the counts; return the rows this
    batch appended.  ``mode`` is ``high_water`` (strictly newer than everything stored) or
    ``key`` (ids not stored yet).  ``schedule_time`` is the batch's fetch time, which a batch without
    valid records does not tell otherwise."""
    load = post_load_id(batch_id)
    if wh.is_logged(load):
        return wh.posts_of_load(load)
    rows = wh.staged_posts(batch_id)
    if schedule_time is None:
        schedule_time = rows.agg(F.min("fetched_at")).first()[0]
    before, _, mark = wh.state(batch_id, exclude_load=load)
    if mode == "high_water":
        new = new_posts_by_time(rows, mark)
    elif mode == "key":
        # The anti join reads the posts table that the append writes to: materialise first.
        new = new_posts_by_key(rows, wh.posts(exclude_load=load)).checkpoint(eager=True)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    wh.store.write_load(new, wh.posts_table, load)
    appended = wh.posts_of_load(load)
    n, top = _count_and_mark(appended)
    wh.write_log("post", batch_id, before, n, schedule_time, load, _later(mark, top))
    return appended


def _later(a, b):
    """The later of two timestamps, ignoring nulls."""
    vals = [v for v in (a, b) if v is not None]
    return max(vals) if vals else None


def latest_per_key(df: DataFrame, key: str, k: int, order) -> DataFrame:
    """The first ``k`` rows per ``key`` in ``order``.  Spark applies the limit per partition
    before the shuffle as well, so a hot key sends at most ``k`` rows per map task."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")


def _newest_first():
    return [F.col("timestamp").desc_nulls_last(), F.col("id").asc_nulls_last()]


def dedupe_new_comments(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop rows with a null or already stored id, then keep one row per id: latest
    timestamp, then greatest likesCount, then smallest text (nulls last)."""
    fresh = rows.where(F.col("id").isNotNull()).join(stored.select("id"), "id", "left_anti")
    w = Window.partitionBy("id").orderBy(
        F.col("timestamp").desc_nulls_last(), F.col("likesCount").desc_nulls_last(), F.col("text").asc_nulls_last()
    )
    return fresh.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def comment_refresh(wh: Warehouse, batch_id: int, per_post: int = 30, dedupe: bool = False) -> DataFrame:
    """Append the landed comments of the posts that batch ``batch_id`` loaded or replays of it were asked
    to load (``per_post`` newest per post), stage them and log the counts.  With no such posts or no
    comments the batch is skipped: nothing is written, not even a log row."""
    load = comment_load_id(batch_id)
    if wh.is_logged(load):
        return wh.comments_of_load(load)
    replayed = wh.store.read_loaded("replayed_urls", REPLAYED_URLS).where(F.col(LOAD_COL).startswith(replay_load_prefix(batch_id)))
    urls = wh.posts_of_load(post_load_id(batch_id)).select("url").union(replayed.select("url"))
    urls = urls.select(F.col("url").alias("postUrl")).distinct()
    rows = wh.ingested_comments(batch_id).join(urls, "postUrl", "left_semi")
    if dedupe:
        rows = dedupe_new_comments(rows, wh.comments(exclude_load=load)).checkpoint(eager=True)
    if rows.isEmpty():
        return wh.spark.createDataFrame([], COMMENTS)
    kept = latest_per_key(rows, "postUrl", per_post, _newest_first())
    schedule_time = wh.ingested_comments(batch_id).agg(F.min("fetched_at")).first()[0]
    _, before, _ = wh.state(batch_id, exclude_load=load)
    wh.store.write_load(kept.select(*COMMENT_COLUMNS), wh.comments_table, load)
    appended = wh.comments_of_load(load)
    # Staged from the load, so that both hold the same choice among tied rows.
    times = wh.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(schedule_time).alias("t"))
    _stage_loaded_comments(wh, appended.withColumn("batch_id", F.lit(batch_id).cast("long")), times)
    wh.write_log("comment", batch_id, before, appended.count(), schedule_time, load)
    return appended


def _stage_loaded_comments(wh: Warehouse, loaded: DataFrame, times: DataFrame) -> None:
    """Write comments that batches loaded as their staged ones; ``times`` has one row per batch."""
    rows = loaded.join(F.broadcast(times), "batch_id").withColumns({"fetched_at": F.col("t"), "scheduledDatetime": F.col("t")})
    wh.write_staged(rows.select(*[f.name for f in STAGED_COMMENTS.fields]), "staged_comments")


def landed_batches(*landed: DataFrame) -> DataFrame:
    """The batch ids present in landing tables, one row each."""
    return reduce(DataFrame.union, [df.select("batch_id") for df in landed]).distinct()


def of_batches(rows: DataFrame, batches: list[int]) -> DataFrame:
    """The rows that belong to ``batches``, which may be thousands after a long pause or at the start."""
    wanted = rows.sparkSession.createDataFrame([(b,) for b in batches], "batch_id long")
    return rows.join(F.broadcast(wanted), "batch_id", "left_semi").select(*rows.columns)


def first_batch(*landed: DataFrame) -> int:
    return landed_batches(*landed).agg(F.min("batch_id")).first()[0]


def pending_batches(wh: Warehouse, batches: DataFrame) -> list[int]:
    """The batches without a post log row, ascending: those of the runs since the last refresh."""
    done = wh.log().where("type = 'post'").select("batch_id")
    return [r[0] for r in batches.join(done, "batch_id", "left_anti").orderBy("batch_id").collect()]


def unfinished_batches(wh: Warehouse, one_by_one: bool = False) -> list[int]:
    """The batches whose posts are loaded, but whose comments may not be, ascending.

    These are the replayed ones without loaded comments and, if batches are loaded ``one_by_one``, the last: a
    run may have stopped between its posts and its comments.
    """
    log = wh.log()
    posts = log.where("type = 'post'").groupBy("batch_id").agg(F.bool_or(F.col(LOAD_COL).startswith(REPLAY)).alias("replayed"))
    last = posts.agg(F.max("batch_id")).scalar()
    due = posts.where(F.col("replayed") | (F.lit(one_by_one) & (F.col("batch_id") == last)))
    return sorted(r[0] for r in due.join(log.where("type = 'comment'"), "batch_id", "left_anti").select("batch_id").collect())


def refresh_all(wh: Warehouse, post_batches: DataFrame, comment_batches: DataFrame, mode: str = "high_water",
                dedupe: bool = False, stop_after: int | None = None) -> DataFrame:
    """Run the refresh over every landed batch in order; restartable.  Batches with a post log
    row are done and are neither restaged nor reloaded, so a restart continues where a stop
    left off, beginning with comments that it left out.  ``stop_after`` processes at most that many batches (used to exercise restarts).

    The default refresh (time-based posts, comments without dedupe) is computed for all
    pending batches at once by :func:`refresh_batches`; the other modes depend on the rows that
    earlier batches appended and run batch by batch.
    """
    at_once = mode == "high_water" and not dedupe
    for b in unfinished_batches(wh, one_by_one=not at_once):
        wh.ingest_comments(comment_batches.where(F.col("batch_id") == b))
        comment_refresh(wh, b, dedupe=dedupe)
    todo = pending_batches(wh, landed_batches(post_batches, comment_batches))
    if stop_after is not None:
        todo = todo[:stop_after]
    if todo:
        posts, comments = of_batches(post_batches, todo), of_batches(comment_batches, todo)
        wh.stage_posts(posts)
        wh.ingest_comments(comments)
        if at_once:
            refresh_batches(wh, todo, batch_times(posts, comments))
        else:
            for b in todo:
                fetched = batch_time(post_batches, comment_batches, b)
                post_refresh(wh, b, mode, schedule_time=fetched)
                comment_refresh(wh, b, dedupe=dedupe)
    return wh.log()


def batch_times(post_batches: DataFrame, comment_batches: DataFrame) -> DataFrame:
    """Per batch_id: ``post_time`` and ``comment_time``, the first fetch time of its landed post
    and comment records (all records, valid or not)."""
    p = post_batches.groupBy("batch_id").agg(F.min("fetched_at").alias("post_time"))
    c = comment_batches.groupBy("batch_id").agg(F.min("fetched_at").alias("comment_time"))
    return p.join(c, "batch_id", "full")


def _load_batch(load_col: str = LOAD_COL):
    """The batch id of a ``post-B`` or ``comment-B`` load id."""
    return F.substring_index(F.col(load_col), "-", -1).cast("long")


def refresh_batches(wh: Warehouse, todo: list[int], times: DataFrame, per_post: int = 30) -> None:
    """The time-based refresh of the staged batches ``todo`` (ascending) in one pass.

    Batch B loads its distinct staged rows later than the mark M(B).  A row raises the mark only
    by being loaded, so M(B) is the stored mark combined with the greatest timestamp of every
    earlier batch: a running maximum over the batches, not a loop.  Comments follow from a join
    on (batch_id, postUrl) with the posts each batch loaded, and the before-counts are running
    sums of the per-batch counts.  The posts of all batches are written as one partition, and so are their
    comments, then all log rows at once, last: a crash before the log leaves the batches pending,
    and rerunning them rewrites the same partitions.
    """
    spark = wh.spark
    run = post_load_id(todo[0])
    posts_before, comments_before, mark0 = wh.state(todo[0])
    pending = spark.createDataFrame([(b,) for b in todo], "batch_id long")
    staged = of_batches(wh.staged_posts(), todo)
    rows = staged.select("batch_id", *POST_COLUMNS).distinct().where(F.col("timestamp").isNotNull())

    # One row per pending batch (at most one per scheduled run): safe to broadcast and to
    # order in a single window partition.
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        pending.join(rows.groupBy("batch_id").agg(F.max("timestamp").alias("latest")), "batch_id", "left")
        .select("batch_id", F.greatest(F.lit(mark0).cast("timestamp"), F.max("latest").over(earlier)).alias("mark"))
    )
    new_posts = rows.join(F.broadcast(marks), "batch_id").where(
        F.col("mark").isNull() | (F.col("timestamp") > F.col("mark"))
    )
    post_load = F.concat(F.lit("post-"), F.lpad(F.col("batch_id").cast("string"), 12, "0"))
    wh.store.write_load(new_posts.select(*POST_COLUMNS, post_load.alias(BATCH_LOAD)), wh.posts_table, run)

    appended = wh.loaded(wh.posts_table, POSTS).where(F.col(STORED_IN) == run).withColumn("batch_id", _load_batch())
    urls = appended.select("batch_id", F.col("url").alias("postUrl")).distinct()
    comments = of_batches(wh.staged("ingested_comments", INGESTED_COMMENTS), todo)
    comment_times = comments.groupBy("batch_id").agg(F.min("fetched_at").alias("t"))
    w = Window.partitionBy("batch_id", "postUrl").orderBy(*_newest_first())
    kept = (
        comments.join(urls, ["batch_id", "postUrl"], "left_semi")
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= per_post)
        .drop("__rn")
    )
    comment_load = F.concat(F.lit("comment-"), F.lpad(F.col("batch_id").cast("string"), 12, "0"))
    wh.store.write_load(kept.select(*COMMENT_COLUMNS, comment_load.alias(BATCH_LOAD)), wh.comments_table, run)
    stored_kept = wh.loaded(wh.comments_table, COMMENTS).where(F.col(STORED_IN) == run).withColumn("batch_id", _load_batch())
    # Staged from the loads, so that both hold the same choice among tied rows.
    _stage_loaded_comments(wh, stored_kept, comment_times)

    # Per-batch counts and the log: all tiny, one row per pending batch.
    post_counts = appended.groupBy("batch_id").agg(F.count("*").alias("n"), F.max("timestamp").alias("top"))
    comment_counts = stored_kept.groupBy("batch_id").agg(F.count("*").alias("n"))
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    post_log = (
        pending.join(post_counts, "batch_id", "left")
        .join(marks, "batch_id")
        .join(times, "batch_id", "left")
        .select(
            F.lit("post").alias("type"),
            "batch_id",
            (F.lit(posts_before) + F.coalesce(F.sum(F.coalesce("n", F.lit(0))).over(upto), F.lit(0))).alias("beforeCount"),
            F.coalesce("n", F.lit(0)).cast("long").alias("newRows"),
            F.coalesce("post_time", "comment_time").alias("scheduleTime"),
            F.greatest("mark", "top").alias("high_water"),
            post_load.alias(LOAD_COL),
        )
    )
    comment_log = (
        comment_counts.join(comment_times, "batch_id")
        .select(
            F.lit("comment").alias("type"),
            "batch_id",
            (F.lit(comments_before) + F.coalesce(F.sum("n").over(upto), F.lit(0))).alias("beforeCount"),
            F.col("n").cast("long").alias("newRows"),
            F.col("t").alias("scheduleTime"),
            F.lit(None).cast("timestamp").alias("high_water"),
            comment_load.alias(LOAD_COL),
        )
    )
    log = post_log.unionByName(comment_log).withColumn("afterCount", F.col("beforeCount") + F.col("newRows"))
    wh.write_logs(log.withColumn("beforeCount", F.col("beforeCount").cast("long")).withColumn(
        "afterCount", F.col("afterCount").cast("long")), run)


def batch_time(post_batches: DataFrame, comment_batches: DataFrame, b: int):
    """When a batch was fetched, from its landed posts or else its comments."""
    t = post_batches.where(F.col("batch_id") == b).agg(F.min("fetched_at")).first()[0]
    if t is None:
        t = comment_batches.where(F.col("batch_id") == b).agg(F.min("fetched_at")).first()[0]
    return t


def chosen_urls(batch_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The urls a time-based refresh of these rows would load against ``stored``."""
    _, mark = _count_and_mark(stored)
    return new_posts_by_time(batch_rows, mark).select("url").distinct()


def replay_batch(wh: Warehouse, batch_id: int, urls: DataFrame, run_time) -> DataFrame:
    """Recovery: load the chosen ``urls`` of a batch again from staging, idempotently.

    Candidates are staged rows of batches up to ``batch_id`` at those urls; per url the newest
    snapshot wins (latest fetched_at, largest batch_id, greatest commentsCount, likesCount,
    id; nulls last).  Only ids not stored yet are appended, and posts without id if their url is not
    stored; one log row records the run.  The comments of all ``urls`` follow with the next refresh.
    """
    # Numbered by the replays that were finished, so that a stopped one is done again in its own place.
    prefix = replay_load_prefix(batch_id)
    load = f"{prefix}{wh.log().where(F.col(LOAD_COL).startswith(prefix)).count():06d}"
    cand = wh.staged_posts(up_to=batch_id).join(urls.select("url").distinct(), "url", "left_semi")
    w = Window.partitionBy("url").orderBy(
        F.col("fetched_at").desc_nulls_last(), F.col("batch_id").desc_nulls_last(),
        F.col("commentsCount").desc_nulls_last(), F.col("likesCount").desc_nulls_last(), F.col("id").desc_nulls_last(),
    )
    newest = cand.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).select(*POST_COLUMNS)
    before, _, mark = wh.state(batch_id, exclude_load=load)
    by_url = F.concat(F.lit("url "), F.col("url"))
    known = wh.posts(exclude_load=load).select(F.explode(F.array("id", by_url)).alias("key")).where("key is not null")
    new = newest.withColumn("key", F.coalesce("id", by_url)).join(known, "key", "left_anti")
    new = new.select(*POST_COLUMNS).checkpoint(eager=True)
    wh.store.write_load(urls.select("url").distinct(), "replayed_urls", load)
    wh.store.write_load(new, wh.posts_table, load)
    appended = wh.posts_of_load(load)
    n, top = _count_and_mark(appended)
    wh.write_log("post", batch_id, before, n, run_time, load, _later(mark, top))
    return appended


def pending_posts(ingested: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed posts newer than everything stored, so not loaded yet (writes nothing)."""
    mark = stored.agg(F.max("timestamp")).scalar()
    rows = ingested.select(*POST_COLUMNS, "batch_id", "fetched_at").distinct().where(F.col("timestamp").isNotNull())
    return rows.where(mark.isNull() | (F.col("timestamp") > mark))


def engagement_growth(ingested: DataFrame) -> DataFrame:
    """Per post and batch that fetched it: its counts, and what they gained since the fetch before."""
    fetches = ingested.where(F.col("id").isNotNull()).groupBy("id", "batch_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max("commentsCount").alias("comments"), F.max("likesCount").alias("likes")
    )
    before = Window.partitionBy("id").orderBy("batch_id")

    def gained(column):
        return F.col(column) - F.lag(column).over(before)

    hours = (F.unix_micros("fetched_at") - F.lag(F.unix_micros("fetched_at")).over(before)) / 3.6e9
    return (
        fetches.withColumns({"comments_gained": gained("comments"), "likes_gained": gained("likes"), "hours": hours})
        .withColumn("comments_per_hour", F.when(F.col("hours") > 0, F.col("comments_gained") / F.col("hours")))
        .drop("hours")
    )


def with_post_versions(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Each comment with its post as it stood when the comment was written.

    The version is the last one fetched by then or, for an older comment, the first one, with ``known_then`` false.  Of versions
    fetched at the same time the one with the greatest counts is taken.  Comments without a time or a known post keep nulls.

    A post has one version per run that fetched it.  Only their times are gathered, to find the one that applies, and
    a join on url and time adds its columns; both joins have unique keys on the side of the posts.
    """
    counts = F.struct("commentsCount", "likesCount", "caption")
    versions = posts.where("url is not null").groupBy("url", F.col("fetched_at").alias("version_at")).agg(F.max(counts).alias("v"))
    versions = versions.withColumnRenamed("url", "postUrl")
    times = versions.groupBy("postUrl").agg(F.array_sort(F.collect_list("version_at")).alias("times"))
    before = F.array_max(F.filter("times", lambda t: t <= F.col("timestamp")))
    version = F.when(F.col("timestamp").isNotNull(), F.coalesce(before, F.get("times", F.lit(0))))
    return (
        comments.join(times, "postUrl", "left")
        .withColumn("version_at", version)
        .join(versions, ["postUrl", "version_at"], "left")
        .select(
            *("postUrl", "id", "text", "timestamp", "version_at"),
            F.col("v.caption").alias("caption"),
            F.col("v.commentsCount").alias("post_comments"),
            F.col("v.likesCount").alias("post_likes"),
            (F.col("version_at") <= F.col("timestamp")).alias("known_then"),
        )
    )


def stage_report(wh: Warehouse) -> DataFrame:
    """Per batch and kind: staged (valid) rows, quarantined rows, distinct non-null ids."""
    def side(kind, valid, bad):
        v = valid.groupBy("batch_id").agg(F.count("*").alias("staged"), F.count_distinct("id").alias("distinct_ids"))
        q = bad.groupBy("batch_id").agg(F.count("*").alias("quarantined"))
        return v.join(q, "batch_id", "full").select(
            "batch_id", F.lit(kind).alias("kind"),
            F.coalesce("staged", F.lit(0)).cast("long").alias("staged"),
            F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
            F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        )

    posts = side("post", wh.staged("staged_posts", STAGED_POSTS), wh.staged("quarantine_posts", LANDED))
    comments = side("comment", wh.staged("staged_comments", STAGED_COMMENTS), wh.staged("quarantine_comments", LANDED))
    return posts.unionByName(comments)


# ---- the first load -----------------------------------------------------------------------------


def newest_posts_of_accounts(posts: DataFrame, accounts: DataFrame, per_account: int = 50) -> DataFrame:
    """The ``per_account`` newest landed posts of each account (``ownerUsername``), one snapshot per url."""
    rows = posts.join(accounts, "ownerUsername", "left_semi").dropDuplicates()
    order = [F.col("batch_id").desc(), *(F.col(c).desc_nulls_last() for c in ("likesCount", "commentsCount", "displayUrl"))]
    return latest_per_key(latest_per_key(rows, "url", 1, order), "ownerUsername", per_account, _newest_first())


def newest_comments_of_posts(comments: DataFrame, urls: DataFrame, per_post: int = 100) -> DataFrame:
    """The ``per_post`` newest landed comments of each post (``url``)."""
    rows = comments.join(urls.select(F.col("url").alias("postUrl")).distinct(), "postUrl", "left_semi")
    return latest_per_key(rows, "postUrl", per_post, [*_newest_first(), F.col("batch_id").asc()])


def first_load(wh: Warehouse, batch_id: int, posts: DataFrame, choose_comments, schedule_time) -> None:
    """Load the first posts and comments of an empty warehouse as those of batch ``batch_id``.

    ``choose_comments`` gets the stored posts and returns their comments.  Both loads are logged, even if
    they hold nothing; a stopped run goes on with the load that has no log row.
    """
    for kind, load, table in (
        ("post", post_load_id(batch_id), wh.posts_table), ("comment", comment_load_id(batch_id), wh.comments_table)
    ):
        if wh.is_logged(load):
            continue
        rows = posts.select(*POST_COLUMNS) if kind == "post" else choose_comments(wh.posts()).select(*COMMENT_COLUMNS)
        wh.store.write_load(rows, table, load)
        stored = wh.posts_of_load(load) if kind == "post" else wh.comments_of_load(load)
        n, top = _count_and_mark(stored)
        wh.write_log(kind, batch_id, 0, n, schedule_time, load, top if kind == "post" else None)
