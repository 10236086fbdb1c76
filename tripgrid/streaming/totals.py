"""Totals tables fed by streaming aggregations.

A streaming aggregation keeps its running totals in Spark's state store,
inside the stream's checkpoint.  In update mode each micro-batch emits only
the totals it changed; they are written to ``<path>/batch=<id>``, replaced
if the micro-batch is replayed, so together with the checkpoint every change
lands exactly once.  Readers take, for every key, the value written by the
latest micro-batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_changes(changed: DataFrame, path: str, batch_id: int) -> None:
    """Write the totals a micro-batch changed to ``<path>/batch=<id>`` (replaced on replay)."""
    changed.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_changed_totals(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current totals: for every key, the value written by the latest micro-batch that changed it.

    Keys are compared NULL-safely, so a NULL key (such as the week of trips
    outside the calendar) is one key.
    """
    from tripgrid.operators.reports import first_per_group

    changes = spark.read.parquet(path)
    return first_per_group(changes, keys, [F.desc("batch")]).drop("batch")
