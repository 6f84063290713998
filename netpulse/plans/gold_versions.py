"""Gold tables in versions: every refresh appears in all four tables at once, or not at all.

A refresh writes its tables to a new folder and then publishes them by adding
one row, in one file, to a list of versions.  Readers look up the folder in that list,
so a refresh broken off before its last step changes nothing for them, and
repeating it starts afresh.  Earlier versions stay readable.  Only one refresh
may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.plans.gold_tables import read_gold, refresh_gold
from netpulse.schemas import struct
from netpulse.sources.tables import read_if_present

VERSIONS_SCHEMA = struct("version INT, folder STRING")


def versions(spark: SparkSession, root: str) -> DataFrame:
    """The published versions and the folders, under ``root``, of their tables."""
    found = read_if_present(spark, f"{root}/versions", VERSIONS_SCHEMA)
    return spark.createDataFrame([], VERSIONS_SCHEMA) if found is None else found


def latest_version(spark: SparkSession, root: str) -> int:
    """The version that readers get unless they ask for another; 0 if none is published."""
    return versions(spark, root).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def publish_gold(spark: SparkSession, silver: DataFrame, root: str) -> int:
    """Refresh the four tables from one view of silver and publish them as the next version, which is returned."""
    folder, version = f"refresh-{uuid.uuid4().hex}", latest_version(spark, root) + 1
    refresh_gold(spark, silver, f"{root}/{folder}")
    published = spark.createDataFrame([(version, folder)], VERSIONS_SCHEMA).coalesce(1)
    published.write.mode("append").parquet(f"{root}/versions")
    return version


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame:
    """A gold table by name, of the latest or a given version; ValueError if that isn't published."""
    wanted = latest_version(spark, root) if version is None else version
    row = versions(spark, root).where(F.col("version") == wanted).first()
    if row is None:
        raise ValueError(f"no version {wanted} of the gold tables in {root}")
    return read_gold(spark, f"{root}/{row['folder']}", table)
