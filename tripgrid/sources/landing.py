"""Reading landed trip files: delimited text of any column layout, with a header line.

Files are read as whole lines, and each one's own header decides where its fields stand
(see :mod:`tripgrid.operators.headers`), so files with further columns or another order
can land in the same folder.  A file whose header lacks a field fails the read, or is
reported, as the caller likes.

Line numbers are exact without a shuffle of the lines: within one task the rows of a file
split arrive in file order, so a row's position is its split's starting line (a running
total over the file's splits) plus its offset inside the split.  The same small table of
splits holds the headers, so files are read twice in all: once for it, once for the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripgrid.operators.headers import bound_fields, header_places, missing_fields, split_fields
from tripgrid.schemas import RAW_FIELDS


def with_file_columns(raw: DataFrame) -> DataFrame:
    """The lines of a text source with their file's path and name and the start of their split."""
    return raw.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"))


def file_splits(lines: DataFrame, sep: str = ";") -> DataFrame:
    """One row per file and split: where its lines start, and the places of the fields in the file's header.

    ``lines`` must come straight from :func:`with_file_columns`, so that the row counter
    follows the file order inside each split.
    """
    blocks = lines.withColumn("_row", F.monotonically_increasing_id()).groupBy("file_path", "file_name", "block_start").agg(
        F.min("_row").alias("first_row"), F.count("*").alias("_lines"), F.min_by("line", "_row").alias("_first_line"))
    in_file = Window.partitionBy("file_path").orderBy("block_start")
    header = F.first("_first_line").over(in_file)
    return blocks.select("file_path", "file_name", "block_start", "first_row", header_places(header, sep).alias("places"),
                         F.coalesce(F.sum("_lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("lines_before"))


def attach_upload_ids(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """``rows`` with ``upload_id`` in place of ``file_name``; a file that ``uploads`` lacks fails the job."""
    unknown = F.raise_error(F.concat(F.lit("landed file is not in uploads: "), F.col("file_name"))).cast("long")
    ids = uploads.select("file_name", F.col("upload_id").alias("_id"))
    return rows.join(ids, "file_name", "left").select(F.coalesce("_id", unknown).alias("upload_id"), *(c for c in rows.columns if c != "file_name"))


def bind_lines(lines: DataFrame, uploads: DataFrame, sep: str = ";", reject: bool = False) -> tuple[DataFrame, DataFrame]:
    """The trip lines of landed files, and the files whose header lacks a field.

    The first has ``upload_id``, ``line_no`` (1-based data line; empty lines count but are
    left out) and the five fields as text; the second has ``upload_id`` and ``missing_fields``.
    ``uploads`` maps ``file_name`` to ``upload_id``; a file that it lacks fails the job, since
    its trips could not be told from those of other unknown files.  Without ``reject``, so
    does a header that lacks a field.
    """
    files = attach_upload_ids(file_splits(lines, sep), uploads).withColumn("missing_fields", missing_fields(F.col("places")))
    complete = F.size("missing_fields") == 0
    if not reject:
        lacking = F.concat(F.lit("landed file lacks header field '"), F.element_at("missing_fields", 1), F.lit("': "), F.col("file_path"))
        complete = F.when(complete, True).otherwise(F.raise_error(lacking).cast("boolean"))
    line_no = (F.col("lines_before") + F.col("_row") - F.col("first_row")).cast("int")
    bound = (lines.withColumn("_row", F.monotonically_increasing_id()).join(files.filter(complete), ["file_path", "block_start"])
             .select("upload_id", line_no.alias("line_no"), "line", "places").filter("line_no > 0 and line <> ''")
             .withColumn("_values", split_fields(F.col("line"), sep)).select("upload_id", "line_no", *bound_fields(F.col("_values"), F.col("places"))))
    return bound, files.filter(F.size("missing_fields") > 0).select("upload_id", "missing_fields").distinct()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``, with its file."""
    return with_file_columns(spark.read.text(path))


def read_landed_lines(spark: SparkSession, path: str, uploads: DataFrame, sep: str = ";") -> DataFrame:
    """Raw trip lines of every file under ``path`` with their upload: ``upload_id, line_no`` and the fields."""
    return bind_lines(read_lines(spark, path), uploads, sep)[0].select("upload_id", "line_no", *RAW_FIELDS)
