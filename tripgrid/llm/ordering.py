"""Number the rows of each group in order, however many rows one group has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tripgrid.llm.tables import stored


def in_order(rows: DataFrame, by: list[str], order: list[str], label: str) -> DataFrame:
    """``rows`` with ``number``, counted from 0 in each group, and ``size``, the rows of the group.

    Spark first deals the rows into ranges of ``by`` and ``order``, so a large group spans
    many ranges.  Each range is numbered by itself and shifted by the rows of its group in
    the ranges before.  Nulls come first, and a null in ``by`` is a group of its own.
    Rows equal in ``order`` are numbered in any order.  The result is a stored table;
    columns named ``number`` or ``size`` are replaced.
    """
    columns = [c for c in rows.columns if c.lower() not in ("number", "size")]
    # A number of its own lets even equal rows fall into different ranges.
    own = stored(rows.select(*(F.col(f"`{c}`") for c in columns), F.monotonically_increasing_id().alias("_row")), label)
    ranges = stored(own.repartitionByRange(*by, *order, "_row").withColumn("_range", F.spark_partition_id()), label)
    group = [F.col(c) for c in by]
    runs = ranges.groupBy(*group, "_range").agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(*(F.col(c).alias(f"_of_{c}") for c in by), F.col("_range").alias("_at"),
                         F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"), F.sum("_rows").over(whole).alias("size"))
    same = F.col("_range") == F.col("_at")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    within = Window.partitionBy(*group, "_range").orderBy(*order, "_row")
    numbered = ranges.withColumn("_place", F.row_number().over(within)).join(starts, same)
    return stored(numbered.select(*(F.col(f"`{c}`") for c in columns), (F.col("_start") + F.col("_place") - 1).alias("number"), "size"), label)
