"""Writing and reading the stored trip tables: Parquet and JDBC.

Tables that uploads are ingested into have files per arrival day; see
:mod:`tripgrid.sources.day_tables`.  The readers here take any folder layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tripgrid.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS
from tripgrid.session import few_listing_tasks

SILVER_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType(), False),
    *[f for f in BRONZE_SCHEMA.fields if f.name in SILVER_COLUMNS and f.name != "upload_id"],
    T.StructField("number_of_trips", T.LongType(), False),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    *[T.StructField(n, T.StringType(), True) for n in
      ["region", "origin_coord", "destination_coord", "datetime", "datasource"]],
    T.StructField("reasons", T.ArrayType(T.StringType()), False),
])


DAILY_COUNTS_SCHEMA = "upload_id long, region string, trip_date date, trips long"


def write_snapshot(trips: DataFrame, path: str, per_upload: bool = False) -> DataFrame:
    """Write trips as a Parquet snapshot at ``path``; fail if anything is already there.

    With ``per_upload`` every upload gets its own ``upload_id=<id>`` folder.
    """
    writer = (by_upload(trips) if per_upload else trips).select(*BRONZE_COLUMNS).write.mode("errorifexists")
    if per_upload:
        writer = writer.partitionBy("upload_id")
    writer.parquet(path)
    return trips.sparkSession.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)


def by_upload(df: DataFrame) -> DataFrame:
    """Group rows by upload before a partitioned write.

    The rebalance hint lets adaptive execution give each upload's rows to few
    tasks (so an upload becomes few files, not one per task), split an upload
    holding a large share of rows over several tasks, and merge small ones.
    """
    return df.hint("rebalance", "upload_id")


def replace_upload_partitions(df: DataFrame, path: str) -> None:
    """Write ``df`` with one folder per upload, replacing only the uploads it contains."""
    # Tasks move their own files into Spark's staging folder, else the driver moves them one by
    # one.  The table changes only afterwards, so a failed run still leaves it as it was.
    (by_upload(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
       .partitionBy("upload_id").parquet(path))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    with few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """A bronze table written by tripgrid, with its stored schema."""
    return _read(spark, path, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """A per-upload silver table written by tripgrid."""
    return _read(spark, path, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """Stored trips per upload, region and date."""
    return spark.read.schema(DAILY_COUNTS_SCHEMA).parquet(path).select("upload_id", "region", "trip_date", "trips")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """A quarantine table written by tripgrid."""
    return _read(spark, path, QUARANTINE_SCHEMA)


# -- JDBC -----------------------------------------------------------------------

# Column types for tables created over JDBC: text as VARCHAR with the stored
# table's limits, so string comparisons work in every database.
BRONZE_JDBC_TYPES = "region VARCHAR(100), datasource VARCHAR(100), period_of_day VARCHAR(100)"
SILVER_JDBC_TYPES = "region VARCHAR(100), period_of_day VARCHAR(20)"


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str | None = None, batch_size: int = 10_000,
                max_connections: int | None = None) -> None:
    """Append rows over JDBC, one connection per partition, in batches.

    ``max_connections`` caps the number of concurrent connections (Spark
    coalesces to that many partitions), so a large cluster does not overwhelm
    the database.  JDBC appends are at-least-once: a retried task may insert
    its rows again.
    """
    writer = df.write.mode("append").option("batchsize", batch_size)
    if max_connections:
        writer = writer.option("numPartitions", max_connections)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 1) -> DataFrame:
    """Read a database table, split into ``num_partitions`` parallel ranges of ``partition_column``.

    Times are read as zone-less values so they keep their wall-clock reading.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    if partition_column and num_partitions > 1:
        return reader.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=dict(properties or {}))
    return reader.jdbc(url, table, properties=dict(properties or {}))


def quote_identifier(spark: SparkSession, url: str, name: str) -> str:
    """``name`` quoted the way Spark's JDBC dialect for ``url`` quotes the columns it creates."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)


def read_bronze_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                     num_partitions: int = 8) -> DataFrame:
    """Stored trips from a database table, read in parallel ``upload_id`` ranges.

    The range bounds come from one small ``min``/``max`` query; every row is read
    exactly once whatever the bounds.
    """
    props = dict(properties or {})
    key = quote_identifier(spark, url, "upload_id")
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        df = read_jdbc(spark, url, table, props)
    else:
        df = read_jdbc(spark, url, table, props, "upload_id", int(lo), int(hi) + 1, num_partitions)
    cols = {c.lower(): c for c in df.columns}
    renamed = df.select(*[F.col(cols[c]).alias(c) for c in BRONZE_COLUMNS])
    return renamed.withColumn("trip_datetime", F.col("trip_datetime").cast("timestamp_ntz"))
