"""Loading the stored trip tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``.  Loaders select columns by
name so Catalyst prunes unread columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgrid.schemas import BRONZE_COLUMNS, CALENDAR_COLUMNS, RAW_FIELDS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, as stored."""
    return spark.read.parquet(table_path(folder, name))


class TripTables:
    """The five trip tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def bronze(self) -> DataFrame:
        """Stored trips: one row per ingested trip, repeats kept."""
        return self._read("trips_bronze").select(*BRONZE_COLUMNS)

    def lines(self) -> DataFrame:
        """Raw lines of the files still in the landing folder, all text."""
        return self._read("trip_lines").select("upload_id", "line_no", *RAW_FIELDS)

    def uploads(self) -> DataFrame:
        return self._read("uploads")

    def calendar(self) -> DataFrame:
        """The reporting calendar: inclusive week intervals with their numbers."""
        return self._read("dim_number_of_week").select(*CALENDAR_COLUMNS)

    def boxes(self) -> DataFrame:
        return self._read("bounding_boxes")
