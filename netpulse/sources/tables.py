"""Reading the given tables of a data folder, and writing layer tables.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``,
a file or a folder of files).  Layer tables written by this library are
folders of Parquet files (the default) or any other format Spark has a
connector for, named by path and optionally registered in the catalog.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of a data folder (filters and projections reach the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single file can feed a file stream source.

    Spark's file stream source needs a folder or a glob; bracketing the last
    character turns a plain path into a glob that matches only itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-backed table as an unbounded stream: existing files first, then new ones.

    For a folder written by a streaming file sink, Spark follows the sink's
    commit log, so only committed files are read, each exactly once.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it is missing; the current one stays current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def namespace_setup(spark: SparkSession, database: str, location: str | None = None,
                    catalog: str | None = None) -> None:
    """Create the database if missing and make it current.

    ``catalog`` selects a configured catalog (for example an Iceberg REST
    catalog set up through ``spark.sql.catalog.<name>.*`` settings).
    """
    qualified = f"{catalog}.{database}" if catalog else database
    create_database(spark, qualified, location)
    spark.sql(f"USE {qualified}")


def table_reset(spark: SparkSession, table: str, schema: StructType, location: str,
                fmt: str = "parquet") -> str:
    """Drop ``table`` and recreate it empty, with its declared schema, at ``location``.

    The table is external: dropping it removes only the catalog entry, so a
    reset never deletes data files; the new, empty location is a fresh
    folder chosen by the caller.  Returns the location.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=location, schema=schema, source=fmt)
    return location


def typed_casts(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, each cast to its declared type."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def table_batch_sink(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert a batch into a catalog table.

    ``insertInto`` matches columns by position, so the rows are first put in
    the table's declared column order and types by name.
    """
    target = df.sparkSession.table(table).schema
    typed_casts(df, target).write.insertInto(table, overwrite=overwrite)


def quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Keep rejected input aside: append it to a quarantine table and return what is stored."""
    rejected.write.mode("append").parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
