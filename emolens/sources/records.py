"""Landed JSON records of the collection service: validation, typing and quarantine.

A record is valid when it is one JSON object in which every *present* known field has its
JSON type (a JSON ``null`` is always allowed).  The check runs on the JVM: each record is
parsed once into a VARIANT and every field's JSON type is read with ``schema_of_variant``, so
a number sent as a string, a string sent as a number, a wrong array element or a truncated
record is caught exactly, which the lenient JSON reader would coerce or null silently.
Valid records are typed with ``try_variant_get``; unknown fields are dropped; invalid records go
unchanged to a quarantine output together with their batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emolens.functions.parsing import iso_instant

# JSON types of the known fields.
STRING, INTEGER, STRING_ARRAY, COMMENT_ARRAY = "string", "integer", "string_array", "comment_array"

LATEST_COMMENT_FIELDS = {
    "id": STRING,
    "text": STRING,
    "ownerUsername": STRING,
    "timestamp": STRING,
    "likesCount": INTEGER,
}

POST_FIELDS = {
    "id": STRING,
    "type": STRING,
    "caption": STRING,
    "hashtags": STRING_ARRAY,
    "url": STRING,
    "commentsCount": INTEGER,
    "firstComment": STRING,
    "latestComments": COMMENT_ARRAY,
    "displayUrl": STRING,
    "likesCount": INTEGER,
    "timestamp": STRING,
    "ownerFullName": STRING,
    "ownerUsername": STRING,
    "ownerId": STRING,
}

COMMENT_FIELDS = {
    "postUrl": STRING,
    "id": STRING,
    "text": STRING,
    "ownerUsername": STRING,
    "timestamp": STRING,
    "likesCount": INTEGER,
}

_TYPED = {
    STRING: "string",
    INTEGER: "bigint",
    STRING_ARRAY: "array<string>",
    COMMENT_ARRAY: "array<struct<id:string,text:string,ownerUsername:string,timestamp:string,likesCount:bigint>>",
}

_INTEGER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _json_type(v: Column) -> Column:
    """The JSON type of a variant value: STRING, BIGINT, ARRAY<...>, OBJECT<...>, VOID (JSON
    null), or null when the value is absent."""
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$['{name}']", "variant")


def _is_type(t: Column, kind: str) -> Column:
    """Whether a JSON type is that of ``kind``; a null or an absent value always is."""
    allowed = ["STRING"] if kind == STRING else list(_INTEGER_SCHEMAS)
    return F.coalesce(t.isin("VOID", *allowed), F.lit(True))


#: The type of an array tells those of all elements: it is STRING only if each is a string or null.  This one is the type of
#: comments that have no other fields than the known ones, so that they need not be looked at one by one.
_PLAIN_COMMENTS = "^ARRAY<(VOID|OBJECT<({}|, )*>)>$".format(
    "|".join(
        f"{name}: (VOID|{'STRING' if kind == STRING else '|'.join(_INTEGER_SCHEMAS)})" for name, kind in LATEST_COMMENT_FIELDS.items()
    )
)


def _comment_ok(e: Column) -> Column:
    ok = _json_type(e).startswith("OBJECT<")
    for name, kind in LATEST_COMMENT_FIELDS.items():
        ok = ok & _is_type(_json_type(_field(e, name)), kind)
    return ok | (_json_type(e) == "VOID")


def _field_ok(v: Column, name: str, kind: str) -> Column:
    f = _field(v, name)
    t = _json_type(f)
    if kind in (STRING, INTEGER):
        return _is_type(t, kind)
    if kind == STRING_ARRAY:
        return F.coalesce(t.isin("VOID", "ARRAY<VOID>", "ARRAY<STRING>"), F.lit(True))
    each_ok = F.forall(F.variant_get(f, "$", "array<variant>"), _comment_ok)
    return F.coalesce((t == "VOID") | t.rlike(_PLAIN_COMMENTS), F.lit(True)) | (t.startswith("ARRAY<") & each_ok)


def _validity(v: Column, fields: dict) -> Column:
    ok = v.isNotNull() & F.col("record").rlike(r"^\s*\{")  # JSON that begins like this is an object
    for name, kind in fields.items():
        ok = ok & _field_ok(v, name, kind)
    return F.coalesce(ok, F.lit(False))


def _typed(v: Column, fields: dict) -> list[Column]:
    out = []
    for name, kind in fields.items():
        value = F.try_variant_get(v, f"$['{name}']", _TYPED[kind])  # invalid records are read as well
        if name == "timestamp":
            value = iso_instant(value)
        out.append(value.alias(name))
    return out


def _dealt_out(landed: DataFrame) -> DataFrame:
    """The landed records in equal parts.  However many parts a file is read in, those without the start of a row group are
    empty, so the number of partitions doesn't tell whether a table is spread; parsing costs far more than this shuffle."""
    if landed.isStreaming:
        return landed
    return landed.repartition(max(landed.rdd.getNumPartitions(), landed.sparkSession.sparkContext.defaultParallelism))


def check_records(landed: DataFrame, fields: dict) -> DataFrame:
    """Landed rows with the typed known fields, ``batch_id, fetched_at, record`` and the flag
    ``__ok``: one parse and one validation per record, whatever is read from it later."""
    parsed = _dealt_out(landed).select("batch_id", "fetched_at", "record", F.try_parse_json("record").alias("__v"))
    # A filter on the flag would be moved ahead of the spreading, where few tasks would parse everything, and parse again here.
    # Filters on what depends on the partition stay where they are.
    ok = _validity(F.col("__v"), fields) & (F.spark_partition_id() >= 0)
    return parsed.select(*_typed(F.col("__v"), fields), "batch_id", "fetched_at", "record", ok.alias("__ok"))


def split_checked(checked: DataFrame, fields: dict) -> tuple[DataFrame, DataFrame]:
    """The valid typed rows and the unchanged invalid rows of :func:`check_records`."""
    valid = checked.where("__ok").select(*fields, "batch_id", "fetched_at")
    quarantine = checked.where(~F.col("__ok")).select("batch_id", "fetched_at", "record")
    return valid, quarantine


def validate_records(landed: DataFrame, fields: dict) -> tuple[DataFrame, DataFrame]:
    """Split landed rows (``batch_id, fetched_at, record``) into typed valid rows (the known
    fields, then ``batch_id, fetched_at``) and the quarantine (the invalid rows unchanged)."""
    return split_checked(check_records(landed, fields), fields)


def ingest_posts(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed post rows (the 14 posts columns plus batch_id, fetched_at) and the quarantine."""
    return validate_records(landed, POST_FIELDS)


def ingest_comments(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed comment rows (the 6 comments columns plus batch_id, fetched_at) and the quarantine."""
    return validate_records(landed, COMMENT_FIELDS)
