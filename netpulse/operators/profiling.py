"""Profiling of a layer: previews, column lists, value counts and missing-value
profiles.

Each profile is one distributed aggregation over the whole table (no loop over
columns or types on the driver), followed by an unpivot of a result that has
one value per column.  Previews use an explicit total order so that they are
reproducible, where a plain ``head`` would depend on file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.functions import epoch_date
from netpulse.operators.silver import SILVER_PING_SQL as _SILVER
from netpulse.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA


def _missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column, counts as missing."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def total_order(df: DataFrame) -> list[Column]:
    """Ascending on every column in declared order, NULL first.

    Spark already sorts NaN after every number and strings by code point, so
    rows tied on this order are identical.
    """
    return [F.col(c).asc_nulls_first() for c in df.columns]


def preview(df: DataFrame, n: int = 100, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows under an explicit order (top-k per partition, then merged)."""
    return df.orderBy(*(order or total_order(df))).limit(n)


def column_list(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(position, column_name) for each column in declared order, from the schema alone."""
    rows = [(i + 1, f.name) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position INT, column_name STRING")


def _as_text(df: DataFrame, name: str) -> Column:
    """A value as text: integers as digits, doubles in shortest round-trip form, NaN as 'NaN'."""
    return F.col(name).cast("string")


def preview_transposed(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` preview rows turned sideways: one row per column.

    Output columns are position, column_name and row_1..row_n (text).  Only
    ``n`` rows are ever transposed; missing rows give NULL cells.
    """
    order = total_order(df)
    top = preview(df, n, order).withColumn("_rn", F.row_number().over(Window.orderBy(*order)))
    cells = top.select(
        "_rn",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(c).alias("column_name"),
                        _as_text(df, c).alias("value"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("cell"),
    ).select("_rn", "cell.position", "cell.value")
    wide = cells.groupBy("position").pivot("_rn", list(range(1, n + 1))).agg(F.first("value"))
    for i in range(1, n + 1):
        wide = wide.withColumnRenamed(str(i), f"row_{i}")
    columns = column_list(df.sparkSession, df.schema)
    return columns.join(wide, "position", "left").select(
        "position", "column_name", *[F.col(f"row_{i}") for i in range(1, n + 1)]
    )


def value_counts(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is a value), most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_first())
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column``, compared as exact text."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_pct): percentage 0-100 of rows missing each column, highest first.

    One aggregation computes every column's share; an unpivot turns the one
    result row into one row per column.
    """
    shares = df.agg(
        *[(F.avg(_missing(df, c).cast("int")) * 100.0).alias(c) for c in df.columns]
    )
    long = shares.unpivot([], df.columns, "column_name", "null_pct")
    return long.orderBy(F.col("null_pct").desc(), F.col("column_name"))


def null_profile_by(df: DataFrame, group: str) -> DataFrame:
    """(group, column_name, null_fraction): share 0-1 of each group's rows missing each column.

    Rows with a NULL group are left out; the group column itself is profiled.
    One grouped aggregation, with no loop over groups.
    """
    value_cols = [f"_m{i}" for i in range(len(df.columns))]
    shares = (
        df.where(F.col(group).isNotNull())
        .groupBy(F.col(group).alias("_group"))
        .agg(*[F.avg(_missing(df, c).cast("int")).alias(value_cols[i]) for i, c in enumerate(df.columns)])
    )
    long = shares.unpivot(["_group"], value_cols, "_slot", "null_fraction")
    names = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(value_cols[i]), F.lit(c))])
    return long.select(
        F.col("_group").alias(group),
        names[F.col("_slot")].alias("column_name"),
        "null_fraction",
    )


def null_extremes_by(profile: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Per group, the k most complete and k least complete columns.

    Ties go to the smaller column name.  The input is one row per group and
    column, so the windows are small.
    """
    by_group = Window.partitionBy(group)
    most = profile.withColumn(
        "rank",
        F.row_number().over(by_group.orderBy(F.col("null_fraction").asc(), F.col("column_name").asc())),
    ).withColumn("side", F.lit("most_complete"))
    least = profile.withColumn(
        "rank",
        F.row_number().over(by_group.orderBy(F.col("null_fraction").desc(), F.col("column_name").asc())),
    ).withColumn("side", F.lit("least_complete"))
    both = most.unionByName(least).where(F.col("rank") <= k)
    return both.select(group, "side", F.col("rank").cast("int"), "column_name", "null_fraction")


def type_counts_by_date(bronze: DataFrame) -> DataFrame:
    """Rows per UTC result date and measurement type (NULL a value of its own in both)."""
    return bronze.groupBy(
        epoch_date("event_timestamp").alias("event_date"), F.col("measurement_type")
    ).agg(F.count(F.lit(1)).alias("row_count"))


# DuckDB statements of the profiles, over a view named probe_results.

_BRONZE_DOUBLES = {f.name for f in BRONZE_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}
_SILVER_DOUBLES = {f.name for f in SILVER_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}


def _missing_sql(name: str, doubles: set[str]) -> str:
    if name in doubles:
        return f"({name} IS NULL OR isnan({name}))"
    return f"({name} IS NULL)"


_ORDER_ALL = ", ".join(f"{c} ASC NULLS FIRST" for c in BRONZE_COLUMNS)

PREVIEW_ROWS_SQL = f"SELECT * FROM probe_results ORDER BY {_ORDER_ALL} LIMIT 100"

COLUMN_LIST_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name
FROM information_schema.columns WHERE table_name = 'probe_results'
"""

TYPE_VALUE_COUNTS_SQL = """
SELECT measurement_type, CAST(COUNT(*) AS BIGINT) AS row_count
FROM probe_results GROUP BY measurement_type
"""

DISTINCT_TYPES_SQL = (
    "SELECT DISTINCT measurement_type FROM probe_results WHERE measurement_type IS NOT NULL"
)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"AVG(CASE WHEN {_missing_sql(c, _BRONZE_DOUBLES)} THEN 1 ELSE 0 END) * 100.0 AS null_pct "
    f"FROM probe_results"
    for c in BRONZE_COLUMNS
)

NULL_PROFILE_BY_TYPE_SQL = " UNION ALL ".join(
    f"SELECT measurement_type, '{c}' AS column_name, "
    f"AVG(CASE WHEN {_missing_sql(c, _BRONZE_DOUBLES)} THEN 1 ELSE 0 END) AS null_fraction "
    f"FROM probe_results WHERE measurement_type IS NOT NULL GROUP BY measurement_type"
    for c in BRONZE_COLUMNS
)

NULL_EXTREMES_BY_TYPE_SQL = f"""
WITH p AS ({NULL_PROFILE_BY_TYPE_SQL})
SELECT * FROM (
  SELECT measurement_type, 'most_complete' AS side,
    CAST(ROW_NUMBER() OVER (PARTITION BY measurement_type ORDER BY null_fraction, column_name)
         AS INTEGER) AS rank, column_name, null_fraction FROM p
  UNION ALL
  SELECT measurement_type, 'least_complete' AS side,
    CAST(ROW_NUMBER() OVER (PARTITION BY measurement_type
                            ORDER BY null_fraction DESC, column_name) AS INTEGER) AS rank,
    column_name, null_fraction FROM p
) r WHERE rank <= 10
"""

TYPE_COUNTS_BY_DATE_SQL = """
SELECT CASE WHEN event_timestamp BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp(event_timestamp * 1000000), '%Y-%m-%d') END AS event_date,
  measurement_type, CAST(COUNT(*) AS BIGINT) AS row_count
FROM probe_results GROUP BY 1, 2
"""

NULL_PROFILE_SILVER_SQL = f"WITH s AS ({_SILVER}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"AVG(CASE WHEN {_missing_sql(c, _SILVER_DOUBLES)} THEN 1 ELSE 0 END) * 100.0 AS null_pct FROM s"
    for c in SILVER_COLUMNS
)
