"""Stored tables with files per arrival day, in which single uploads can be replaced.

Rows lie in ``arrival_date=<day>`` folders, so the number of files follows days and data
size, not uploads.  An upload belongs to the day it arrived on, which never changes.
Uploads without a known arrival share the folder without a date.

Replacing uploads touches their days only.  On a day that holds none of them yet, new
files are added; other days are rewritten, in one commit.  So a retry never adds a row,
and a new upload doesn't rewrite those before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripgrid.functions.times import utc_date
from tripgrid.session import scratch_path

DAY = "arrival_date"
#: Name that Spark gives to the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whichever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def with_days(ids: DataFrame, uploads: DataFrame | None) -> DataFrame:
    """``upload_id, arrival_date`` of each upload in ``ids``."""
    found = ids.select("upload_id").distinct()
    if uploads is None:
        return found.withColumn(DAY, F.lit(None).cast("date"))
    days = uploads.groupBy("upload_id").agg(F.min(utc_date(F.col("uploaded_at"))).alias(DAY))
    return found.join(days, "upload_id", "left")


def kept_ids(ids: DataFrame) -> DataFrame:
    """``ids`` as a table in the shared scratch folder, so that they are worked out once.

    Spark knows the size of that table.  As long as it is small, joins send it to the trips
    instead of shuffling them.
    """
    path = f"{scratch_path(ids.sparkSession, 'upload-ids')}/rows"
    ids.write.parquet(path)
    return ids.sparkSession.read.schema(ids.schema).parquet(path)


def _on(days: list[dt.date | None]) -> Column:
    """Whether a row lies on one of ``days``; Spark reads only their folders."""
    return F.when(F.col(DAY).isNull(), F.lit(None in days)).otherwise(F.col(DAY).isin([day for day in days if day]))


def write_days(dated: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows with their day: ``overwrite`` the days that occur, or ``append`` files to them."""
    # Rebalancing gives a day to few tasks and splits one that is too large for them.
    (dated.hint("rebalance", DAY).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))


def append_rows(rows: DataFrame, path: str, uploads: DataFrame | None = None) -> None:
    """Add ``rows`` to the table at ``path`` as they are."""
    write_days(rows.join(with_days(rows, uploads), "upload_id").select(*rows.columns, DAY), path, "append")


def replace_uploads(rows: DataFrame, path: str, replaced: DataFrame) -> None:
    """Let ``rows`` be all that the table at ``path`` holds of the uploads in ``replaced``.

    ``replaced`` has ``upload_id, arrival_date``, with every upload that ``rows`` has.  One
    that ``rows`` lacks has nothing stored afterwards.
    """
    spark = rows.sparkSession
    dated = rows.join(replaced, "upload_id").select(*rows.columns, DAY)
    days, held = [row[DAY] for row in replaced.select(DAY).distinct().collect()], []
    if path_exists(spark, path):
        table = spark.read.schema(dated.schema).parquet(path).filter(_on(days))
        own = replaced.select("upload_id", F.lit(True).alias("own"))
        found = table.select("upload_id", DAY).join(own, "upload_id", "left").groupBy(DAY).agg(
            F.count("own").alias("own"), F.count_if(F.col("own").isNull()).alias("others")).filter("own > 0").collect()
        held = [row[DAY] for row in found]
    if held:
        others = table.filter(_on(held)).join(own, "upload_id", "left_anti")
        new = dated.filter(_on(held))
        filled = {row[DAY] for row in new.select(DAY).distinct().collect()} | {row[DAY] for row in found if row["others"]}
        write_days(others.unionByName(new), path)
        for day in set(held) - filled:
            # Spark leaves a day alone that gets no rows, so its files are replaced by one without any.
            empty = dated.drop(DAY).limit(0).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static")
            empty.parquet(f"{path.rstrip('/')}/{DAY}={day or NO_DAY}")
    if not days or set(days) - set(held):
        write_days(dated.filter(~_on(held)), path, "append")
