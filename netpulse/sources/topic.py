"""A keyed, partitioned topic: Kafka, or a folder of Parquet files laid out like one.

Records carry the Kafka source columns (key, value, topic, partition, offset,
timestamp, timestampType, headers).  All records of one key go to one
partition.  The folder layout keeps one sub-folder per partition
(``partition=N``), so a consumer can read a single partition, and it can be
read as a batch table or tailed as a stream.

The Kafka paths need the Spark Kafka connector on the classpath; the folder
backend needs nothing beyond Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from netpulse.schemas import struct
from netpulse.sources.tables import read_if_present

# Partitions of the measurement topic.
DEFAULT_PARTITIONS = 4
DEFAULT_TOPIC = "measurements.raw"
# Kafka's timestampType for a producer-assigned creation time.
CREATE_TIME = 0

HEADERS_TYPE = "array<struct<key:string,value:binary>>"
FOLDER_TOPIC_SCHEMA = struct(
    "key BINARY, value BINARY, topic STRING, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT, partition INT"
)


def partition_for(key: Column, partitions: int = DEFAULT_PARTITIONS) -> Column:
    """Partition of a key: a hash of its text modulo the partition count.

    Deterministic, so equal keys always share a partition.
    """
    return F.pmod(F.hash(key.cast("string")), F.lit(partitions)).cast("int")


def header(name: str, value: Column) -> Column:
    """One record header (name, bytes)."""
    return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))


def header_value(headers: Column, name: str) -> Column:
    """Text of the first header called ``name``, or NULL."""
    matching = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.element_at(matching, 1)["value"].cast("string")


def _marks_path(path: str) -> str:
    # Spark's file readers skip names starting with '_', so the marks never
    # appear as records.
    return f"{path.rstrip('/')}/_offset_marks"


def _next_offset(spark: SparkSession, path: str) -> int:
    """First free offset: one past the highest offset recorded by earlier publishes.

    Reads only the small table of per-publish marks, never the records.
    """
    marks = read_if_present(spark, _marks_path(path), struct("next_offset BIGINT"))
    top = None if marks is None else marks.agg(F.max("next_offset")).first()[0]
    return 0 if top is None else int(top)


def publish(
    records: DataFrame,
    path: str,
    topic: str = DEFAULT_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    fmt: str = "parquet",
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Append keyed records (``key``, ``value`` text or bytes, optional ``timestamp``
    and ``headers``) to a topic, each record in the partition of its key.

    Folder topic: no shuffle; each task writes its records into the partition
    sub-folders.  Offsets are unique and increase from one publish to the
    next: each publish starts after the high-water mark the previous one
    recorded (observed during the write, so the topic is never rescanned).  Kafka: the
    explicit ``partition`` column routes records the same way.
    """
    cols = records.columns
    ts = F.col("timestamp").cast("timestamp") if "timestamp" in cols else F.current_timestamp()
    headers = F.col("headers") if "headers" in cols else F.lit(None).cast(HEADERS_TYPE)
    keyed = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        partition_for(F.col("key"), partitions).alias("partition"),
        ts.alias("timestamp"),
        F.lit(CREATE_TIME).alias("timestampType"),
        headers.alias("headers"),
    )
    if fmt == "kafka":
        (
            keyed.select("key", "value", "topic", "partition", "headers")
            .write.format("kafka")
            .options(**(kafka_options or {}))
            .save()
        )
        return
    spark = keyed.sparkSession
    base = _next_offset(spark, path)
    out = keyed.withColumn("offset", F.monotonically_increasing_id() + F.lit(base))
    seen = Observation("published")
    out = out.observe(seen, F.max("offset").alias("top"), F.count(F.lit(1)).alias("records"))
    out.write.mode("append").partitionBy("partition").format(fmt).save(path)
    top = seen.get.get("top")
    if top is not None:
        spark.createDataFrame([(int(top) + 1,)], "next_offset BIGINT").write.mode("append").parquet(
            _marks_path(path)
        )


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet",
               kafka_options: dict[str, str] | None = None) -> DataFrame:
    """The whole topic as a batch DataFrame of records."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", "includeHeaders": "true"}
        opts.update(kafka_options or {})
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(fmt).load(path)


def stream_topic(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
                 kafka_options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream from the earliest offset.

    Kafka: offsets are tracked in the query checkpoint.  Folder: the file
    source records every file it has read in the checkpoint, so a restart
    reads only new files, each once.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "includeHeaders": "true", "failOnDataLoss": "true"}
        opts.update(kafka_options or {})
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(fmt).schema(schema or FOLDER_TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
