"""Validation of landed JSON records (records below are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from emolens.sources import records as RC
from emolens.sources.schemas import LANDED

POST_RECORDS = [
    '{"id":"1","type":"Image","caption":"好靚😍","hashtags":["hk"],"url":"u1","commentsCount":2,'
    '"latestComments":[{"id":"9","text":"👍🏻"}],"likesCount":5,"timestamp":"2024-01-02T11:04:05.000+08:00",'
    '"ownerUsername":"a","ownerId":"7","extra":1}',
    '{"id":"2","caption":null,"hashtags":[],"url":"u2","latestComments":[],"timestamp":"soon"}',
    '{"id":"3",',
    '{"id":"4","likesCount":"5"}',
    '{"id":5}',
    '{"id":"6","hashtags":["a",1]}',
    '{"id":"7","latestComments":[{"id":"9","likesCount":"x"}]}',
    "[1]",
    '{"id":"1","type":"Image","caption":"好靚😍","hashtags":["hk"],"url":"u1","commentsCount":2,'
    '"latestComments":[{"id":"9","text":"👍🏻"}],"likesCount":5,"timestamp":"2024-01-02T11:04:05.000+08:00",'
    '"ownerUsername":"a","ownerId":"7","extra":1}',
]


def test_posts(spark):
    t = dt.datetime(2024, 1, 3)
    landed = spark.createDataFrame([(1, t, r) for r in POST_RECORDS], LANDED)
    valid, bad = RC.ingest_posts(landed)
    rows = {r.id: r for r in valid.collect()}
    assert valid.count() == 3  # the repeated record stays repeated
    assert set(rows) == {"1", "2"}
    assert rows["1"].timestamp == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows["1"].hashtags == ["hk"] and rows["1"].latestComments[0].text == "👍🏻"
    assert rows["2"].timestamp is None and rows["2"].hashtags == [] and rows["2"].caption is None
    assert "extra" not in valid.columns
    assert sorted(r.record for r in bad.collect()) == sorted(POST_RECORDS[2:8])


def test_comments_keep_text_byte_for_byte(spark):
    recs = ['{"postUrl":"u","id":"1","text":" 好\\u00a0😂\\n ","timestamp":"2024-01-01T00:00:00Z","likesCount":0,"replies":[]}',
            '{"postUrl":"u","id":"2","text":"x","timestamp":"","likesCount":1.5}']
    valid, bad = RC.ingest_comments(spark.createDataFrame([(1, None, r) for r in recs], LANDED))
    assert [r.text for r in valid.collect()] == [" 好 😂\n "]
    assert bad.count() == 1


def test_selecting_valid_records_parses_each_once(spark):
    landed = spark.createDataFrame([(1, None, r) for r in POST_RECORDS], LANDED)
    for rows in RC.ingest_posts(landed):
        plan = rows._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")
        filters = [line for line in plan.splitlines() if "filter " in line]
        assert filters and all(line.count("parsejson") <= 1 for line in filters), plan


def test_records_are_parsed_once_after_spreading(spark):
    """A table landed as one file is one scan task; its records are parsed by all tasks, and once."""
    landed = spark.createDataFrame([(1, None, '{"id": "a"}'), (1, None, '{"id": 1}')], LANDED).coalesce(1)
    for rows in RC.ingest_posts(landed):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 1, plan
        assert plan.index("parseJson") < plan.index("RoundRobinPartitioning"), plan


def test_types_of_array_elements(spark):
    def post(comments, tags="null"):
        return f'\n {{"hashtags":{tags},"latestComments":{comments}}}'

    good = [post("null"), post("[]"), post("[null]", "[null]"), post("[{}]", '["a",null]'), post('[{"likesCount":1},null,{"likesCount":null}]'),
            post('[{"id":"1","x":{"id":2}}]'), post('[{"x":1,"id":"1"},{"x":"id: STRING"}]')]
    bad = [post('{"id":"1"}'), post("[1]"), post("[[]]"), post('[{"id":"1"},{"id":2}]'), post('[{"likesCount":1},{"likesCount":1.5}]'),
           post('[{"x":1,"id":1}]'), post('[{"id":"1"},"a"]'), post("null", '"a"'), post("null", "[[]]"), post("null", '{"a":"b"}'),
           post('[{"text":{"id":"1"}}]'), '"{}"', "null", ""]
    rows = spark.createDataFrame([(i, None, r) for i, r in enumerate(good + bad)], LANDED)
    valid, invalid = RC.ingest_posts(rows)
    assert sorted(r.batch_id for r in valid.collect()) == list(range(len(good)))
    assert sorted(r.record for r in invalid.collect()) == sorted(bad)


def test_records_of_one_partition_are_dealt_out(spark):
    landed = spark.createDataFrame([(i, None, '{"id": "a"}') for i in range(100)], LANDED).repartition(8, F.lit(1))
    tasks = RC.ingest_posts(landed)[0].groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 50
