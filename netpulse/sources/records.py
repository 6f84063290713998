"""Topic records <-> raw-layer rows.

Decoding reads each record value as UTF-8 strict JSON and picks the 23 raw
fields by exact name, renaming the six feed names that differ.  Two policies:

* tolerant (the ingest default): never fails; a value that is not a JSON
  object is skipped (and can be quarantined with its reason), a field that
  cannot be converted becomes NULL, numbers given as text are accepted and
  fractional counts are truncated toward zero;
* strict: a record is kept only if every field is absent, null or of its
  declared JSON kind, and values are taken as written.

Encoding is the inverse: a raw-layer row becomes a keyed JSON record under
the feed's field names, with NULL fields left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.functions.jsontext import (
    is_json_null,
    is_object,
    keep_rows,
    kind,
    lenient_double,
    lenient_integer,
    member,
    strict_integer_ok,
    strict_number_ok,
    strict_string_ok,
    text_value,
    utf8_text,
    with_strict_json,
)
from netpulse.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, feed_name

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"

# Key of a record whose probe id is NULL.
NULL_PROBE_KEY = "unknown"


def _v(name: str) -> str:
    return f"_v_{name}"


def _k(name: str) -> str:
    return f"_k_{name}"


def classify_records(records: DataFrame) -> DataFrame:
    """Records with the parsed value (``_root``) and a skip reason (NULL when kept)."""
    p = with_strict_json(records, utf8_text(F.col("value")), "_root")
    root = F.col("_root")
    reason = F.when(root.isNull(), F.lit(NOT_JSON)).when(~is_object(root), F.lit(NOT_OBJECT))
    return p.withColumn("reason", reason)


def _with_fields(classified: DataFrame, fields: Sequence[T.StructField] = BRONZE_SCHEMA.fields) -> DataFrame:
    """Add each raw field's member (``_v_<name>``) and its JSON kind (``_k_<name>``), matched by exact name.

    One cast of the object to a struct of VARIANT fields looks every
    member up in a single pass, much cheaper than separate path lookups.
    """
    members = "struct<" + ",".join(f"`{feed_name(f.name)}`:variant" for f in fields) + ">"
    with_struct = classified.withColumn("_members", F.try_variant_get(F.col("_root"), "$", members))
    found = with_struct.select(
        "*", *[F.col("_members").getField(feed_name(f.name)).alias(_v(f.name)) for f in fields]
    )
    return found.select("*", *[kind(F.col(_v(f.name))).alias(_k(f.name)) for f in fields])


def _tolerant_field(field: T.StructField) -> Column:
    v, k = F.col(_v(field.name)), F.col(_k(field.name))
    dtype = field.dataType
    if isinstance(dtype, T.IntegerType):
        out = lenient_integer(v, k, 32)
    elif isinstance(dtype, T.LongType):
        out = lenient_integer(v, k, 64)
    elif isinstance(dtype, T.DoubleType):
        out = lenient_double(v, k)
    else:
        out = text_value(v, k)
    return out.cast(dtype).alias(field.name)


def _strict_field_ok(field: T.StructField) -> Column:
    v, k = F.col(_v(field.name)), F.col(_k(field.name))
    dtype = field.dataType
    if isinstance(dtype, T.IntegerType):
        ok = strict_integer_ok(v, k, 32)
    elif isinstance(dtype, T.LongType):
        ok = strict_integer_ok(v, k, 64)
    elif isinstance(dtype, T.DoubleType):
        ok = strict_number_ok(k)
    else:
        ok = strict_string_ok(k)
    return v.isNull() | is_json_null(v) | ok


def _strict_field(field: T.StructField) -> Column:
    v = F.col(_v(field.name))
    return F.try_variant_get(v, "$", field.dataType.simpleString()).alias(field.name)


def decode_tolerant(
    records: DataFrame,
    keep: tuple[str, ...] = ("partition", "offset"),
    columns: Sequence[str] = BRONZE_COLUMNS,
    payload: bool = False,
) -> DataFrame:
    """Raw-layer rows from record values, never failing (see module notes).

    ``keep`` names record columns carried in front of the raw columns, of which
    ``columns`` picks some.  With ``payload`` the whole JSON object follows as a
    VARIANT of that name, for the fields that the raw layer leaves out.
    """
    wanted = [BRONZE_SCHEMA[name] for name in columns]
    fields = _with_fields(classify_records(records), wanted)
    whole = [F.col("_root").alias("payload")] if payload else []
    return keep_rows(
        fields, F.col("reason").isNull(), [*[F.col(c) for c in keep], *map(_tolerant_field, wanted), *whole]
    )


def decode_strict(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Raw-layer rows from records whose every field has its declared JSON kind."""
    fields = _with_fields(classify_records(records))
    all_ok = F.col("reason").isNull()
    for f in BRONZE_SCHEMA.fields:
        all_ok = all_ok & _strict_field_ok(f)
    return keep_rows(
        fields, all_ok, [*[F.col(c) for c in keep], *[_strict_field(f) for f in BRONZE_SCHEMA.fields]]
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that tolerant decoding skips, with the reason (quarantine output)."""
    c = classify_records(records)
    return keep_rows(c, F.col("reason").isNotNull(), [F.col("partition"), F.col("offset"), F.col("reason")])


def rejected_record_reasons(records: DataFrame) -> DataFrame:
    """Skipped records per topic partition and reason, to watch input quality per partition."""
    return (
        rejected_records(records)
        .groupBy("partition", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def record_key(prb_id: Column) -> Column:
    """Key of an encoded raw row: the probe id's digits, or 'unknown' when NULL."""
    return F.coalesce(prb_id.cast("string"), F.lit(NULL_PROBE_KEY))


def record_encode(bronze: DataFrame) -> DataFrame:
    """(key, value) text records: one JSON object per raw row under the feed's names.

    NULL fields are left out; NaN latencies are left out too, since JSON has
    no NaN.
    """
    fields = []
    for f in BRONZE_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(feed_name(f.name)))
    return bronze.select(
        record_key(F.col("prb_id")).alias("key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("value"),
    )


def key_payload_mismatch(records: DataFrame) -> DataFrame:
    """Records whose key differs from the probe id inside their object value.

    Only values whose prb_id is an integer, JSON null or absent are checked.
    """
    c = classify_records(records)
    c = c.withColumn("_prb", member(F.col("_root"), "prb_id"))
    prb = F.col("_prb")
    # Integer literals: 64-bit ones, and longer ones that VARIANT keeps as DECIMAL(n,0).  So is 7.0, but shorter.
    is_int = kind(prb).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\((19|2\d|3\d),0\))$")
    expected = (
        F.when(prb.isNull(), F.lit("unknown"))
        .when(is_json_null(prb), F.lit("None"))
        .when(is_int, F.try_variant_get(prb, "$", "string"))
    )
    checked = c.select(
        "partition",
        "offset",
        "reason",
        F.col("key").cast("string").alias("key_text"),
        expected.alias("expected_key"),
    )
    differs = (
        F.col("reason").isNull()
        & F.col("expected_key").isNotNull()
        & (F.col("key_text").isNull() | (F.col("key_text") != F.col("expected_key")))
    )
    return keep_rows(checked, differs, [F.col("partition"), F.col("offset"), F.col("key_text"), F.col("expected_key")])



def partition_load(records: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct keys, and the busiest key with its records.

    Ties for the busiest key go to the smallest key by bytes.  Counting per
    (partition, key) first keeps a hot key to one partial count per task.
    """
    per_key = records.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("key").alias("key")))
    agg = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"), F.count("key").alias("keys"), top.alias("top")
    )
    return agg.select(
        "partition",
        "records",
        "keys",
        F.make_valid_utf8(F.col("top.key").cast("string")).alias("top_key"),
        (-F.col("top.neg_n")).alias("top_key_records"),
    )


def record_event_lag(records: DataFrame) -> DataFrame:
    """Seconds from each record's result time to its record time (may be negative or huge)."""
    decoded = decode_tolerant(records, ("partition", "offset", "timestamp"), ["event_timestamp"])
    return decoded.where(F.col("event_timestamp").isNotNull()).select(
        "partition",
        "offset",
        "event_timestamp",
        (F.unix_micros(F.col("timestamp")) / F.lit(1_000_000.0) - F.col("event_timestamp")).alias(
            "lag_seconds"
        ),
    )


# DuckDB statement of the partition load report over a view named topic_records.
PARTITION_LOAD_SQL = """
WITH per_key AS (
  SELECT "partition", key, COUNT(*) AS n FROM topic_records GROUP BY 1, 2
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY "partition" ORDER BY n DESC, key ASC NULLS FIRST) AS r
  FROM per_key
)
SELECT "partition", CAST(SUM(n) AS BIGINT) AS records, CAST(COUNT(key) AS BIGINT) AS keys,
  decode(MAX(CASE WHEN r = 1 THEN key END)) AS top_key,
  CAST(MAX(CASE WHEN r = 1 THEN n END) AS BIGINT) AS top_key_records
FROM ranked GROUP BY 1
"""
