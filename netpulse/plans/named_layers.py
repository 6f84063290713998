"""All layers as named tables of one database, for readers who know tables, not paths.

Every run replaces the six tables.  Each gets a new folder, so the data files
of an earlier run stay for whoever still reads them.  Bronze can be stored in
another format than the rest; readers don't notice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators import gold
from netpulse.operators.silver import refine
from netpulse.plans.gold_tables import DIM_DATETIME, DIM_DESTINATION, DIM_PROBE, FACT
from netpulse.schemas import (
    BRONZE_SCHEMA,
    DIM_DATETIME_SCHEMA,
    DIM_DESTINATION_SCHEMA,
    DIM_PROBE_SCHEMA,
    FACT_SCHEMA,
    SILVER_SCHEMA,
)
from netpulse.sources.tables import create_database, table_batch_sink, table_reset
from netpulse.sources.topic import stream_topic
from netpulse.streaming.jobs import AVAILABLE_NOW, bronze_from_records, start_append

BRONZE = "bronze_measurements"
SILVER = "silver_ping"
TABLES = {
    BRONZE: BRONZE_SCHEMA,
    SILVER: SILVER_SCHEMA,
    DIM_PROBE: DIM_PROBE_SCHEMA,
    DIM_DESTINATION: DIM_DESTINATION_SCHEMA,
    DIM_DATETIME: DIM_DATETIME_SCHEMA,
    FACT: FACT_SCHEMA,
}


def build_named_layers(
    spark: SparkSession,
    topic_path: str,
    database: str,
    folder: str,
    bronze_format: str = "parquet",
    topic_format: str = "parquet",
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Fill the six tables of ``database`` from everything on the topic now.

    Bronze and silver are written by streams, silver by tailing the bronze
    table; the gold tables follow from that silver.  ``folder`` must be new: it
    takes the tables' files and the streams' checkpoints.
    """
    create_database(spark, database, f"{folder}/database")
    formats = {name: bronze_format if name == BRONZE else "parquet" for name in TABLES}
    for name, schema in TABLES.items():
        table_reset(spark, f"{database}.{name}", schema, f"{folder}/tables/{name}", formats[name])

    def append(rows: DataFrame, name: str) -> None:
        checkpoint = f"{folder}/checkpoints/{name}"
        start_append(rows, f"{database}.{name}", checkpoint, AVAILABLE_NOW, formats[name], table=True).awaitTermination()
        spark.catalog.refreshTable(f"{database}.{name}")

    append(bronze_from_records(stream_topic(spark, topic_path, None, topic_format, kafka_options)), BRONZE)
    append(refine(spark.readStream.table(f"{database}.{BRONZE}")), SILVER)
    silver = spark.table(f"{database}.{SILVER}")
    for name, rows in {
        DIM_PROBE: gold.dim_probe(silver),
        DIM_DESTINATION: gold.dim_destination(silver),
        DIM_DATETIME: gold.dim_datetime(silver),
        FACT: gold.fact_network_quality(silver),
    }.items():
        table_batch_sink(rows, f"{database}.{name}", overwrite=True)


def describe_layers(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of each table, as readers find it by name: its type, all rows and those with a value."""

    def columns(name: str) -> DataFrame:
        table = spark.table(f"{database}.{name}")
        counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"filled_{c}") for c in table.columns])
        described = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(position).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col("rows").alias("row_count"),
                F.col(f"filled_{field.name}").alias("filled_rows"),
            )
            for position, field in enumerate(table.schema.fields, 1)
        ]
        return counts.select(F.inline(F.array(*described)))

    return reduce(DataFrame.unionByName, map(columns, TABLES))
