"""Streams over a landing folder: same answers as batch, and restarts count nothing twice."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from emolens.operators import incremental as I
from emolens.operators import sentiment as S
from emolens.plans import loads
from emolens.sources import records as RC
from emolens.sources.schemas import COMMENTS, LABELLED_TEXTS, LANDED, POSTS
from emolens.sources.tables import TableStore, read_table
from emolens.streaming import landing as L


def _land(spark, src, folder, table, batches):
    df = read_table(spark, src, table).where(F.col("batch_id").isin(batches))
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_tmp", f"{table}-{min(batches)}"))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp", f"{table}-{min(batches)}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_tmp", f"{table}-{min(batches)}", part), os.path.join(folder, f"{table}-{min(batches)}.parquet"))


def test_emoji_count_stream_restart(spark, store, sf01):
    # sf0.01 lands several batches, so the stream can stop half-way and restart.
    landing = os.path.join(store.root.replace("file:", ""), "landing")
    os.makedirs(os.path.join(landing, "_tmp"))
    ids = sorted(r[0] for r in read_table(spark, sf01, "comment_batches").select("batch_id").distinct().collect())
    assert len(ids) > 1
    first, rest = ids[: len(ids) // 2], ids[len(ids) // 2:]
    _land(spark, sf01, landing, "comment_batches", first)
    run = lambda: L.maintained(spark, landing, "comment_emoji_counts", store.path("counts"), store.path("_ck"))
    run()
    _land(spark, sf01, landing, "comment_batches", rest)
    run()  # restart from the checkpoint
    got = {r.emoji: (r.occurrences, r.records) for r in run().collect()}  # nothing new: nothing changes
    valid = RC.ingest_comments(read_table(spark, sf01, "comment_batches"))[0]
    expected = {r.emoji: (r.occurrences, r.records) for r in L.comment_emoji_counts(valid).collect()}
    assert got == expected and got


def test_ingest_stream_equals_batch_refresh(spark, store, sf001):
    from emolens.session import new_run_dir
    from emolens.sources.tables import TableStore

    landing = os.path.join(store.root.replace("file:", ""), "landing")
    os.makedirs(os.path.join(landing, "_tmp"))
    ids = sorted(r[0] for r in read_table(spark, sf001, "post_batches").select("batch_id").distinct().collect())
    wh = loads.warehouse(spark, sf001, "stream", TableStore(spark, new_run_dir(spark, "stream")))
    ck = store.path("_ck")
    for b in ids:
        _land(spark, sf001, landing, "post_batches", [b])
        _land(spark, sf001, landing, "comment_batches", [b])
        L.ingest_stream(spark, landing, wh, ck)
    L.ingest_stream(spark, landing, wh, ck)
    streamed = sorted(tuple(r) for r in wh.log().drop("load_id").collect())
    batch = sorted(tuple(r) for r in loads.refresh_all_batches(spark, sf001).collect())
    assert streamed == batch
    assert wh.posts().count() == I.Warehouse(wh.store).posts().count()


def _write(spark, landing, name, batch, records):
    """Land made-up records as one file."""
    part = os.path.join(landing, "_tmp", name)
    rows = [(batch, dt.datetime(2024, 1, batch + 1), json.dumps(r)) for r in records]
    spark.createDataFrame(rows, LANDED).coalesce(1).write.parquet(part)
    file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.rename(os.path.join(part, file), os.path.join(landing, f"{name}.parquet"))


def _post(pid, day):
    return {"id": pid, "url": f"https://p.example/{pid}/", "timestamp": f"2024-01-{day:02d}T12:00:00Z", "ownerUsername": "a"}


def _comment(cid, pid):
    return {"id": cid, "postUrl": f"https://p.example/{pid}/", "text": "好😂", "timestamp": "2024-01-09T12:00:00Z"}


def test_batch_in_several_micro_batches_is_loaded_whole(spark, store):
    landing = os.path.join(store.root.replace("file:", ""), "landing")
    os.makedirs(os.path.join(landing, "_tmp"))
    wh = I.Warehouse(TableStore(spark, store.path("store")))
    wh.seed(spark.createDataFrame([], POSTS), spark.createDataFrame([], COMMENTS))
    _write(spark, landing, "post_batches-1a", 1, [_post("p2", 2)])
    _write(spark, landing, "post_batches-1b", 1, [_post("p3", 3)])
    _write(spark, landing, "comment_batches-1", 1, [_comment("c2", "p2"), _comment("c3", "p3")])
    _write(spark, landing, "post_batches-2", 2, [_post("p4", 4)])
    L.ingest_stream(spark, landing, wh, store.path("_ck"), max_files=1)
    assert {r.id for r in wh.posts().collect()} == {"p2", "p3", "p4"}
    assert {r.id for r in wh.comments().collect()} == {"c2", "c3"}
    log = sorted((r.type, r.batch_id, r.beforeCount, r.newRows) for r in wh.log().collect())
    assert log == [("comment", 1, 0, 2), ("post", 1, 0, 2), ("post", 2, 2, 1)]

    # A record of a batch that was loaded is listed, not loaded and not lost.
    _write(spark, landing, "post_batches-1c", 1, [_post("p9", 9)])
    L.ingest_stream(spark, landing, wh, store.path("_ck"), max_files=1)
    assert {r.id for r in wh.posts().collect()} == {"p2", "p3", "p4"}
    assert [(r.kind, r.batch_id) for r in L.late_records(wh).collect()] == [("post", 1)]
    assert {r.id for r in wh.staged_posts(1).collect()} == {"p2", "p3", "p9"}
    assert sorted((r.type, r.batch_id, r.beforeCount, r.newRows) for r in wh.log().collect()) == log


def test_first_seen_over_two_runs(spark, store):
    landing = os.path.join(store.root.replace("file:", ""), "landing")
    os.makedirs(os.path.join(landing, "_tmp"))
    run = lambda: L.maintained(spark, landing, "post_first_seen", store.path("seen"), store.path("_ck"))
    _write(spark, landing, "post_batches-2", 2, [_post("p1", 1), _post("p1", 1)])
    run()
    _write(spark, landing, "post_batches-3", 3, [_post("p1", 1)])
    assert [(r.id, r.first_batch_id, r.fetches, r.records) for r in run().collect()] == [("p1", 2, 2, 3)]


def _land_folders(spark, landing):
    """Land made-up records of two batches, each table as a folder of files."""
    for name, make in (("post_batches", lambda b: _post(f"p{b}", b)), ("comment_batches", lambda b: _comment(f"c{b}", f"p{b}"))):
        rows = [(b, dt.datetime(2024, 1, b + 1), json.dumps(make(b))) for b in (1, 2)]
        spark.createDataFrame(rows, LANDED).repartition(2, "record").write.parquet(f"{landing}/{name}.parquet")


@pytest.mark.parametrize("aggregate, rows", [
    ("comment_times", 2),
    ("comment_emoji_counts", 1),
    ("hourly_emoji_counts", 1),
    ("comment_sentiment", 2),
    ("post_first_seen", 2),
])
def test_tables_landed_as_folders_are_read(spark, store, aggregate, rows):
    _land_folders(spark, store.path("landing"))
    labelled = spark.createDataFrame([(1, "好", 1), (2, "壞", 0)], LABELLED_TEXTS)
    inputs = (S.sentiment_model(labelled),) if aggregate == "comment_sentiment" else ()
    assert L.maintained(spark, store.path("landing"), aggregate, store.path("out"), store.path("_ck"), inputs=inputs).count() == rows


def test_folders_of_batches_are_loaded(spark, store):
    _land_folders(spark, store.path("landing"))
    wh = I.Warehouse(TableStore(spark, store.path("store")))
    wh.seed(spark.createDataFrame([], POSTS), spark.createDataFrame([], COMMENTS))
    L.ingest_stream(spark, store.path("landing"), wh, store.path("_ck"))
    assert {r.id for r in wh.posts().collect()} == {"p1", "p2"} and {r.id for r in wh.comments().collect()} == {"c1", "c2"}


def test_late_comment_joins_two_bursts(spark, store):
    landing = os.path.join(store.root.replace("file:", ""), "landing")
    os.makedirs(os.path.join(landing, "_tmp"))

    def run():
        times = L.maintained(spark, landing, "comment_times", store.path("times"), store.path("_ck"))
        return [(str(r.burst_start)[11:], str(r.burst_end)[11:], r.comments, r.commenters)
                for r in L.comment_bursts(times).orderBy("burst_start").collect()]

    def at(cid, time, owner):  # a made-up comment
        return {**_comment(cid, "p1"), "timestamp": f"2024-01-09T{time}Z", "ownerUsername": owner}

    _write(spark, landing, "comment_batches-1", 1, [at("c1", "12:00:00", "a"), at("c1", "12:00:00", "a"), at("c2", "13:00:00", None)])
    assert run() == [("12:00:00", "12:00:00", 1, 1), ("13:00:00", "13:00:00", 1, 0)]
    _write(spark, landing, "comment_batches-2", 2, [at("c3", "12:30:00", "a"), at("c4", "13:30:01", "b"), at("c1", "12:00:00", "a")])
    expected = [("12:00:00", "13:00:00", 3, 1), ("13:30:01", "13:30:01", 1, 1)]
    assert run() == expected
    assert run() == expected  # nothing new: nothing changes
