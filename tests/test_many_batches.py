"""Jobs that catch up with many batches write as many partitions as runs, not one per batch."""

import datetime as dt
import json
import os

import pytest

from emolens.plans import loads, recurring
from emolens.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A data folder with eight batches of made-up posts and comments."""
    folder = str(tmp_path_factory.mktemp("landed"))
    url = "https://p.example/{}/".format

    def at(batch):
        return f"2024-01-{batch + 1:02d}T12:00:00Z"

    posts = [{"id": f"p{b}", "url": url(b), "caption": "好😂", "timestamp": at(b), "ownerUsername": "a"} for b in range(1, 9)]
    comments = [{"id": f"c{b}", "postUrl": url(b), "text": "好😂👍", "timestamp": at(b), "ownerUsername": "b"} for b in range(1, 9)]
    tables = {name: [] for name in SCHEMAS}
    for name, records in (("post_batches", posts), ("comment_batches", comments)):
        tables[name] = [(b, dt.datetime(2024, 1, b + 2), json.dumps(r)) for b, r in enumerate(records, 1)]
    tables["labelled_texts"] = [(1, "好", 1), (2, "壞", 0)]
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    recurring.emoji_totals_by_load,
    loads.stage_batches,
    loads.refresh_all_batches,
    loads.late_post_loss,
    loads.recover_and_refresh,
    loads.first_load_and_refresh,
    loads.replay_last_batch,
    recurring.refresh_and_report,
])
def test_partitions_follow_runs(spark, store, landed, job):
    job(spark, landed, store=store).collect()
    root = store.root.replace("file:", "")
    partitions = {table: sum("=" in d for d in os.listdir(f"{root}/{table}")) for table in os.listdir(root)}
    assert partitions["staged_posts"] and max(partitions.values()) <= 3, partitions
