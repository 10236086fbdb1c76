"""Reading corpus tables and keeping intermediate ones where all executors see them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tripgrid.session import scratch_path
from tripgrid.sources.tables import read_table

ROWS_PER_BUCKET = 1_000
MOST_BUCKETS = 100_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``."""
    return read_table(spark, folder, "documents")


def stored(rows: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """Write ``rows`` to the shared scratch folder and return a read of that table.

    This cuts the lineage: a lost executor costs the tasks it ran, not the work
    behind this table.
    """
    path = f"{scratch_path(rows.sparkSession, label)}/rows"
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.parquet(path)


class PassingTables:
    """Stores tables for the steps inside a ``with`` block and deletes them after it.

    What the block leaves behind must be stored elsewhere by then.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def __enter__(self) -> PassingTables:
        return self

    def stored(self, rows: DataFrame, label: str) -> DataFrame:
        """As the function of this name."""
        self.paths.append(scratch_path(self.spark, label))
        rows.write.parquet(f"{self.paths[-1]}/rows")
        return self.spark.read.parquet(f"{self.paths[-1]}/rows")

    def __exit__(self, *_) -> None:
        # Only folders that this object made.
        for path in self.paths:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete what finished steps have shuffled.

    It does so when the driver's JVM collects garbage, which a driver with much free
    memory may put off until the executors' disks are full.
    """
    spark.sparkContext._jvm.System.gc()


def with_row_numbers(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a stored table of ``document``, the row as a struct, and ``row``, a number of its own.

    Ids can be missing or shared, so what drops single rows goes by these numbers.
    """
    return stored(rows.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), label, "zstd")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def numbered(rows: DataFrame, total: int, by: list[str], place: str, ties: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the order of ``place``, without one task per group.

    ``place`` holds values from 0 up to 1, spread about evenly.  The rows fall into
    equal ranges of it; each range is numbered by itself and shifted by the rows in
    the ranges before it.  So a group that holds most rows is still dealt over many
    tasks.  ``ties`` orders rows of equal place; rows equal in these too must be
    interchangeable.
    """
    ranges = min(max(total // ROWS_PER_BUCKET, 16), MOST_BUCKETS)
    rows = rows.withColumn("_range", F.least(F.floor(F.col(place) * ranges), F.lit(ranges - 1)).cast("int"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*by, "_range").agg(F.count("*").alias("_n"))
              .select(*(F.col(c).alias(f"_of_{c}") for c in by), F.col("_range").alias("_at"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    same = F.col("_range") == F.col("_at")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    within = Window.partitionBy(*by, "_range").orderBy(place, *ties)
    return (rows.withColumn("_row", F.row_number().over(within)).join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_range", "_at", "_start", "_row", "_n", *(f"_of_{c}" for c in by)))
