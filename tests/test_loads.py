"""Incremental loads: the hand case of one refresh batch, reruns, replays and restarts (posts, comments
and landed records below are made up for the test)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from emolens.operators import incremental as I
from emolens.sources.schemas import COMMENTS, LANDED, POSTS


def _post(pid, ts):
    return {"id": pid, "url": f"https://p.example/{pid}/", "timestamp": ts, "ownerUsername": "a", "hashtags": [],
            "latestComments": [], "commentsCount": 1}


def _landed(spark, batch, records, fetched="2024-01-02 00:00:00"):
    rows = [(batch, dt.datetime.fromisoformat(fetched), r if isinstance(r, str) else json.dumps(r)) for r in records]
    return spark.createDataFrame(rows, LANDED)


def _stored_posts(spark, items):
    rows = [(pid, None, None, [], f"https://p.example/{pid}/", 1, None, [], None, None,
             dt.datetime.fromisoformat(ts), None, "a", None) for pid, ts in items]
    return spark.createDataFrame(rows, POSTS)


def _warehouse(spark, store, posts):
    wh = I.Warehouse(store)
    wh.seed(posts, spark.createDataFrame([], COMMENTS))
    return wh


BATCH = [_post("p2", "2024-01-01T12:00:00Z"), _post("p3", "2024-01-01T11:00:00Z"), _post("p4", "2024-01-01T12:00:00Z"),
         _post("p5", "2024-01-01T13:00:00Z"), _post("p6", None), '{"id": "p7",']  # the last record is truncated on purpose


def _log(wh):
    return [(r.type, r.beforeCount, r.newRows, r.afterCount) for r in wh.log().orderBy("load_id").collect()]


def test_pending_then_high_water_load(spark, store):
    wh = _warehouse(spark, store, _stored_posts(spark, [("p1", "2024-01-01 10:00:00"), ("p2", "2024-01-01 12:00:00")]))
    wh.stage_posts(_landed(spark, 1, BATCH))
    assert {r.id for r in I.pending_posts(wh.staged_posts(1), wh.posts()).collect()} == {"p5"}
    got = {r.id for r in I.post_refresh(wh, 1).collect()}
    assert got == {"p5"}
    assert _log(wh) == [("post", 2, 1, 3)]
    # Running the batch again once logged appends and logs nothing.
    I.post_refresh(wh, 1)
    assert _log(wh) == [("post", 2, 1, 3)]
    assert wh.posts().count() == 3
    assert wh.staged("quarantine_posts", LANDED).count() == 1


def test_key_mode_keeps_late_posts(spark, store):
    wh = _warehouse(spark, store, _stored_posts(spark, [("p1", "2024-01-01 10:00:00"), ("p2", "2024-01-01 12:00:00")]))
    wh.stage_posts(_landed(spark, 1, BATCH))
    assert {r.id for r in I.post_refresh(wh, 1, mode="key").collect()} == {"p3", "p4", "p5", "p6"}
    assert _log(wh) == [("post", 2, 4, 6)]


def test_empty_target_takes_every_dated_row(spark, store):
    wh = _warehouse(spark, store, spark.createDataFrame([], POSTS))
    wh.stage_posts(_landed(spark, 1, BATCH))
    assert {r.id for r in I.post_refresh(wh, 1).collect()} == {"p2", "p3", "p4", "p5"}
    assert _log(wh) == [("post", 0, 4, 4)]


def test_same_rows_again_add_nothing_and_skip_comments(spark, store):
    wh = _warehouse(spark, store, _stored_posts(spark, [("p1", "2024-01-01 10:00:00"), ("p2", "2024-01-01 12:00:00")]))
    posts = _landed(spark, 1, BATCH)
    comments = _landed(spark, 1, [{"postUrl": "https://p.example/p5/", "id": "c1", "text": "好😂", "timestamp": "2024-01-01T14:00:00Z"}])
    I.refresh_all(wh, posts, comments)
    again = _landed(spark, 2, BATCH)
    I.refresh_all(wh, posts.unionByName(again), comments)
    log = [(r.type, r.batch_id, r.beforeCount, r.newRows, r.afterCount) for r in wh.log().orderBy("load_id").collect()]
    assert ("post", 2, 3, 0, 3) in log
    assert ("comment", 1, 0, 1, 1) in log
    assert not [r for r in log if r[0] == "comment" and r[1] == 2]


def test_replay_is_idempotent(spark, store):
    wh = _warehouse(spark, store, _stored_posts(spark, [("p1", "2024-01-01 10:00:00"), ("p2", "2024-01-01 12:00:00")]))
    older = dict(_post("p5", "2024-01-01T13:00:00Z"), commentsCount=1)
    newer = dict(_post("p5", "2024-01-01T13:00:00Z"), commentsCount=7)
    wh.stage_posts(_landed(spark, 1, [older], "2024-01-02 00:00:00").unionByName(_landed(spark, 2, [newer], "2024-01-03 00:00:00")))
    urls = spark.createDataFrame([("https://p.example/p5/",)], "url string")
    run = dt.datetime(2024, 1, 4)
    got = I.replay_batch(wh, 2, urls, run).collect()
    assert [(r.id, r.commentsCount) for r in got] == [("p5", 7)]
    assert I.replay_batch(wh, 2, urls, run).count() == 0
    assert sorted((r.beforeCount, r.newRows, r.afterCount) for r in wh.log().collect()) == [(2, 1, 3), (3, 0, 3)]


def test_restart_equals_one_run(spark, store, sf01):
    from emolens.plans import loads
    from emolens.session import new_run_dir
    from emolens.sources.tables import TableStore

    full = loads.refresh_all_batches(spark, sf01).collect()
    st = TableStore(spark, new_run_dir(spark, "restart"))
    part = loads.refresh_all_batches(spark, sf01, store=st, stop_after=2).count()
    resumed = loads.refresh_all_batches(spark, sf01, store=st).collect()
    assert sorted(map(tuple, resumed), key=str) == sorted(map(tuple, full), key=str)
    assert 0 < part < len(full)
    posts = [r for r in sorted(full, key=lambda r: (r.type, r.batch_id)) if r.type == "post"]
    for prev, cur in zip(posts, posts[1:]):
        assert cur.beforeCount == prev.afterCount
    for r in full:
        assert r.afterCount == r.beforeCount + r.newRows


def test_staging_before_a_refresh_changes_nothing(spark, store):
    wh = _warehouse(spark, store, _stored_posts(spark, [("p1", "2024-01-01 10:00:00"), ("p5", "2024-01-01 13:00:00")]))
    posts = _landed(spark, 1, BATCH)
    comments = _landed(spark, 1, [{"postUrl": "https://p.example/p5/", "id": "c1", "text": "好", "timestamp": None}])
    wh.stage_posts(posts)
    wh.stage_comments(comments)
    I.refresh_all(wh, posts, comments)
    # No post is newer than the stored ones, so no comment is loaded either.
    assert _log(wh) == [("post", 2, 0, 2)]
    assert wh.comments().count() == 0


def test_staging_a_corrected_batch_clears_its_quarantine(spark, store):
    wh = _warehouse(spark, store, spark.createDataFrame([], POSTS))
    wh.stage_posts(_landed(spark, 1, BATCH))
    wh.stage_posts(_landed(spark, 1, BATCH[:2]))
    wh.stage_comments(_landed(spark, 1, ["{"]))  # not valid JSON on purpose
    got = {(r.kind, r.staged, r.quarantined, r.distinct_ids) for r in I.stage_report(wh).collect()}
    assert got == {("post", 2, 0, 2), ("comment", 0, 1, 0)}


def test_restaging_one_of_several_batches_keeps_the_others(spark, store):
    wh = _warehouse(spark, store, spark.createDataFrame([], POSTS))
    wh.stage_posts(_landed(spark, 1, BATCH).unionByName(_landed(spark, 2, BATCH)).unionByName(_landed(spark, 3, BATCH)))
    wh.stage_posts(_landed(spark, 2, BATCH[:2]))
    assert [wh.staged_posts(b).count() for b in (1, 2, 3)] == [5, 2, 5]
    got = {(r.batch_id, r.staged, r.quarantined) for r in I.stage_report(wh).collect()}
    assert got == {(1, 5, 1), (2, 2, 0), (3, 5, 1)}


def test_posts_of_a_stopped_refresh_are_not_seen_twice(spark, store, monkeypatch):
    wh = _warehouse(spark, store, spark.createDataFrame([], POSTS))
    days = [_landed(spark, b, [_post(f"p{b}", f"2024-01-0{b}T12:00:00Z")]) for b in (1, 2, 3)]
    posts, none = days[0].unionByName(days[1]).unionByName(days[2]), spark.createDataFrame([], LANDED)
    with monkeypatch.context() as m:
        m.setattr(wh, "write_logs", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            I.refresh_all(wh, posts, none)
    assert wh.posts().count() == 0
    I.replay_batch(wh, 1, spark.createDataFrame([("https://p.example/p1/",)], "url string"), dt.datetime(2024, 1, 4))
    I.refresh_all(wh, posts, none)
    assert sorted(r.id for r in wh.posts().collect()) == ["p1", "p2", "p3"]
    assert [r.id for b in (2, 3) for r in wh.posts_of_load(I.post_load_id(b)).collect()] == ["p2", "p3"]


def test_posts_without_id_are_replayed_once(spark, store):
    wh = _warehouse(spark, store, spark.createDataFrame([], POSTS))
    wh.stage_posts(_landed(spark, 1, [dict(_post("p8", "2024-01-01T13:00:00Z"), id=None)]))
    urls = spark.createDataFrame([("https://p.example/p8/",)], "url string")
    run = dt.datetime(2024, 1, 4, tzinfo=dt.timezone.utc)
    assert I.replay_batch(wh, 1, urls, run).count() == 1
    assert I.replay_batch(wh, 1, urls, run).count() == 0
    assert wh.posts().count() == 1
    times = {str(r[0]) for r in wh.log().selectExpr("date_format(scheduleTime, 'yyyy-MM-dd HH:mm')").collect()}
    assert times == {"2024-01-04 00:00"}


def test_stopped_replay_is_done_again_in_place(spark, store, monkeypatch):
    wh = _warehouse(spark, store, spark.createDataFrame([], POSTS))
    wh.stage_posts(_landed(spark, 1, BATCH))
    urls = spark.createDataFrame([("https://p.example/p5/",)], "url string")
    with monkeypatch.context() as m:
        m.setattr(wh, "write_log", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            I.replay_batch(wh, 1, urls, dt.datetime(2024, 1, 4))
    I.replay_batch(wh, 1, urls, dt.datetime(2024, 1, 4))
    assert _log(wh) == [("post", 0, 1, 1)] and wh.posts().count() == 1


def test_comments_are_loaded_once_by_id(spark, store):
    wh = I.Warehouse(store)
    stored = [("https://p.example/p5/", "c1", "old", "b", None, 1)]
    wh.seed(_stored_posts(spark, [("p1", "2024-01-01 10:00:00")]), spark.createDataFrame(stored, COMMENTS))
    comment = lambda cid, likes, text: {"postUrl": "https://p.example/p5/", "id": cid, "text": text, "likesCount": likes,
                                        "timestamp": "2024-01-01T14:00:00Z"}
    records = [comment("c1", 5, "x"), comment("c2", 1, "a"), comment("c2", 3, "b"), comment("c2", 3, "c"), comment(None, 1, "n")]
    I.refresh_all(wh, _landed(spark, 1, BATCH), _landed(spark, 1, records), dedupe=True)
    assert [(r.id, r.likesCount, r.text) for r in wh.comments_of_load(I.comment_load_id(1)).collect()] == [("c2", 3, "b")]
    # A batch whose comments are all stored writes no log row.
    I.refresh_all(wh, _landed(spark, 2, [_post("p9", "2024-01-02T13:00:00Z")]), _landed(spark, 2, [dict(comment("c2", 9, "z"), postUrl="https://p.example/p9/")]), dedupe=True)
    assert [r.batch_id for r in wh.log().where("type = 'comment'").collect()] == [1]


def test_first_loads_feed_the_refresh(spark, store, sf01):
    from emolens.plans import loads

    posts = loads.initial_post_load(spark, sf01, store=store).count()
    comments = loads.initial_comment_load(spark, sf01, store=store)
    targets = {r[0] for r in I.Warehouse(store).posts().select("url").collect()}
    assert posts > 0 and comments.count() > 0 and {r.postUrl for r in comments.collect()} <= targets
    loads.post_refresh(spark, sf01, store=store)
    assert [r.beforeCount for r in I.Warehouse(store).log().collect()] == [posts]


def test_first_load_and_refresh_restarts(spark, store, sf01):
    from emolens.plans import loads

    whole = sorted(map(tuple, loads.first_load_and_refresh(spark, sf01).collect()), key=str)
    loads.first_load_and_refresh(spark, sf01, store=store, stop_after=1)
    assert sorted(map(tuple, loads.first_load_and_refresh(spark, sf01, store=store).collect()), key=str) == whole
    wh = I.Warehouse(store)
    for kind, rows in (("post", wh.posts().count()), ("comment", wh.comments().count())):
        log = sorted((r for r in wh.log().where(F.col("type") == kind).collect()), key=lambda r: r.batch_id)
        assert log[0].beforeCount == 0 and log[-1].afterCount == rows
        assert all(b.beforeCount == a.afterCount for a, b in zip(log, log[1:]))


def test_appending_to_a_replaced_table_keeps_its_rows(spark, store):
    rows = spark.createDataFrame([(1,)], "n long")
    assert store.overwrite(rows, "numbers").columns == ["n"]
    store.write_load(rows.withColumn("n", F.col("n") + 1), "numbers", "second")
    store.write_load(rows.withColumn("n", F.col("n") + 1), "numbers", "second")
    assert sorted(r.n for r in store.read("numbers").collect()) == [1, 2]
    assert [r.n for r in store.overwrite(rows, "numbers").collect()] == [1]


def _stored(wh):
    return tuple(sorted(map(str, df.collect())) for df in (wh.posts(), wh.comments()))


@pytest.mark.parametrize("mode", [{}, {"mode": "key"}, {"dedupe": True}])
@pytest.mark.parametrize("stopped_before", ["posts", "log of posts", "comments", "log of comments"])
def test_stop_replay_and_refresh_equal_one_refresh(spark, store, monkeypatch, mode, stopped_before):
    from emolens.session import new_run_dir
    from emolens.sources.tables import TableStore

    def landed(b):
        urls = [f"https://p.example/p{b}{k}/" for k in range(3)]
        posts = [_post(f"p{b}{k}", f"2024-01-0{b}T1{k}:00:00Z") for k in range(3)]
        comments = [{"postUrl": u, "id": f"c{b}{k}", "text": "好", "timestamp": None} for k, u in enumerate(urls)]
        return _landed(spark, b, posts), _landed(spark, b, comments)

    posts, comments = (one.unionByName(two).unionByName(three) for one, two, three in zip(landed(2), landed(3), landed(4)))
    start = _stored_posts(spark, [("p1", "2024-01-01 10:00:00")])
    whole = _warehouse(spark, TableStore(spark, new_run_dir(spark, "whole")), start)
    I.refresh_all(whole, posts, comments, **mode)

    wh = _warehouse(spark, store, start)
    I.refresh_all(wh, posts, comments, stop_after=1, **mode)
    wh.stage_posts(posts)
    urls = spark.createDataFrame([(f"https://p.example/p3{k}/",) for k in range(3)], "url string")
    with monkeypatch.context() as m:
        def stop(*a, **k):
            raise RuntimeError("stopped")

        name = {"posts": "write_load", "log of posts": "write_log"}.get(stopped_before)
        if name:
            m.setattr(wh.store if name == "write_load" else wh, name, stop)
            m.setattr(wh.store if name == "write_load" else wh, "write_partitions" if name == "write_load" else "write_logs", stop)
            with pytest.raises(RuntimeError):
                I.post_refresh(wh, 3, mode.get("mode", "high_water"))
        else:
            I.replay_batch(wh, 3, urls, dt.datetime(2024, 1, 9))
            m.setattr(wh, "write_log", stop)
            if stopped_before == "log of comments":
                wh.ingest_comments(comments)
                with pytest.raises(RuntimeError):
                    I.comment_refresh(wh, 3, dedupe=mode.get("dedupe", False))
    I.replay_batch(wh, 3, urls, dt.datetime(2024, 1, 9))
    for _ in range(2):
        I.refresh_all(wh, posts, comments, **mode)
        assert _stored(wh) == _stored(whole)


def test_recovery_can_be_stopped(spark, store, sf01):
    from emolens.plans import loads

    whole = loads.recover_and_refresh(spark, sf01).collect()
    loads.recover_and_refresh(spark, sf01, store=store, stop_after=0)
    loads.recover_and_refresh(spark, sf01, store=store, stop_after=1)
    again = loads.recover_and_refresh(spark, sf01, store=store).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, whole))
    refreshed = loads.refresh_all_batches(spark, sf01).drop("scheduleTime").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, refreshed))
