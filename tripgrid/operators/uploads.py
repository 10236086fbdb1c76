"""Audits of landed uploads: lineage, completeness, copies and late trips.

Copy detection never pairs uploads up blindly.  Each upload is reduced to a
fingerprint (its row count plus two independent sums of 64-bit row hashes,
an order-independent multiset hash); uploads sharing a fingerprint are
candidate copies of the group's first upload.  Rows are hashed where they are
read, so only one small row per upload crosses the shuffle for this step.
Each candidate is then verified exactly against its original: their row
contents are counted and compared key by key, NULL equal to NULL, so a hash
collision can never make two different uploads copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripgrid.functions.points import snap
from tripgrid.functions.times import epoch_minutes_utc, instant_epoch_minutes
from tripgrid.operators.joins import bounded_broadcast
from tripgrid.operators.lines import to_bronze, with_reasons
from tripgrid.schemas import COORDINATES, RAW_FIELDS

# Seeds of the two independent row hashes that make up a fingerprint.
_SEEDS = (0x5EED, 0x7A11)


def _row_hashes(cols: list[Column]) -> list[Column]:
    """Two 64-bit hashes of a row; NULL hashes differently from any text."""
    tagged = [F.coalesce(c.cast("string"), F.lit("\u0000null")) for c in cols]
    nulls = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    first = F.xxhash64(*tagged, nulls)
    second = F.xxhash64(F.lit(_SEEDS[1]), *tagged, nulls)
    return [first, second]


def fingerprints(rows: DataFrame, key: str, cols: list[Column]) -> DataFrame:
    """(key, rows, h1, h2): a multiset fingerprint of each key's rows.

    """
    h1, h2 = _row_hashes(cols)
    hashed = rows.select(F.col(key), h1.cast("decimal(20,0)").alias("_h1"), h2.cast("decimal(20,0)").alias("_h2"))
    # Exact decimal sums: equal multisets give equal sums, and partial sums
    # combine map-side like any other aggregate.
    return hashed.groupBy(key).agg(
        F.count("*").alias("rows"), F.sum("_h1").alias("h1"), F.sum("_h2").alias("h2"),
    )


def first_of_copy_group(prints: DataFrame, uploads: DataFrame) -> DataFrame:
    """(upload_id, original_upload_id) for uploads that repeat an earlier upload.

    Uploads are ordered by arrival time, then id; an upload without a known
    arrival time comes last.  The original is the first upload of its
    fingerprint group.
    """
    ordered = prints.join(uploads.select("upload_id", "uploaded_at"), "upload_id", "left")
    arrival_order = F.struct(F.col("uploaded_at").isNull().alias("unknown"), "uploaded_at", "upload_id")
    firsts = ordered.groupBy("rows", "h1", "h2").agg(F.min(arrival_order).alias("_first"))
    return (
        ordered.join(firsts, ["rows", "h1", "h2"])
        .select("upload_id", F.col("_first.upload_id").alias("original_upload_id"))
        .filter(F.col("upload_id") != F.col("original_upload_id"))
    )


def verified_copies(rows: DataFrame, candidates: DataFrame, content: dict[str, Column]) -> DataFrame:
    """The candidate (upload_id, original_upload_id) pairs whose row multisets are equal.

    ``content`` names the columns (as expressions over ``rows``) that must be
    equal.  The candidate pairs (one small row per suspected copy) are
    checkpointed once and broadcast behind a size check, so only the rows of
    candidates and their originals are read into the comparison and no row of
    any other upload is shuffled.  Row contents are counted per upload; the
    original's counts are matched to each of its candidates, NULL equal to
    NULL, and any difference rejects the pair.
    """
    names = list(content)
    pairs = candidates.select("upload_id", "original_upload_id").checkpoint()
    pairs_b = bounded_broadcast(pairs)
    originals = bounded_broadcast(pairs.select(F.col("original_upload_id").alias("upload_id")).distinct())
    projected = rows.select("upload_id", *[expr.alias(name) for name, expr in content.items()])
    copy_side = projected.join(pairs_b, "upload_id").groupBy("upload_id", "original_upload_id", *names).agg(
        F.count("*").alias("n"))
    original_side = (
        projected.join(originals, "upload_id", "left_semi")
        .groupBy(F.col("upload_id").alias("original_upload_id"), *names).agg(F.count("*").alias("n_original"))
        .join(pairs_b, "original_upload_id")
    )
    a, b = copy_side.alias("a"), original_side.alias("b")
    keys = [F.col("a.upload_id") == F.col("b.upload_id")] + [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in names]
    compared = a.join(b, keys, "full_outer").select(
        F.coalesce(F.col("a.upload_id"), F.col("b.upload_id")).alias("upload_id"),
        F.coalesce(F.col("a.n"), F.lit(0)).alias("n"), F.coalesce(F.col("b.n_original"), F.lit(0)).alias("n_original"),
    )
    differing = compared.filter(F.col("n") != F.col("n_original")).select("upload_id").distinct()
    return pairs.join(differing, "upload_id", "left_anti")


def duplicate_uploads(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Landed uploads that repeat an earlier landed upload line for line."""
    content = {"line_no": F.col("line_no"), **{c: F.col(c) for c in RAW_FIELDS}}
    candidates = first_of_copy_group(fingerprints(lines, "upload_id", list(content.values())), uploads)
    return verified_copies(lines, candidates, content)


def dedupe_reuploaded_trips(trips: DataFrame, uploads: DataFrame) -> DataFrame:
    """Stored trips without the rows of uploads that copy an earlier upload.

    Stored rows are compared as multisets per upload, coordinates on the
    grid so that 32-bit and exact storage of the same file agree.
    """
    content = {"region": F.col("region"), "datasource": F.col("datasource"),
               **{c: snap(F.col(c)) for c in COORDINATES},
               "trip_datetime": F.col("trip_datetime"), "period_of_day": F.col("period_of_day")}
    candidates = first_of_copy_group(fingerprints(trips, "upload_id", list(content.values())), uploads)
    # The verified copies are few: materialise them once for the size check and the join.
    copies = verified_copies(trips, candidates, content).select("upload_id").checkpoint()
    return trips.join(bounded_broadcast(copies), "upload_id", "left_anti").select(*trips.columns)


def repeated_trip_lines(lines: DataFrame) -> DataFrame:
    """Line contents occurring at least twice within one upload (NULL equals NULL)."""
    return (
        lines.groupBy("upload_id", *RAW_FIELDS).agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def tag_upload_lineage(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """File name and arrival time of the upload each line came from (NULL when unknown)."""
    files = uploads.select("upload_id", "file_name", "uploaded_at")
    return lines.select("upload_id", "line_no").join(bounded_broadcast(files), "upload_id", "left")


def upload_completeness(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Landed versus declared line counts per landed upload."""
    landed = lines.groupBy("upload_id").agg(F.count("*").alias("landed_lines"))
    declared = uploads.select("upload_id", "declared_lines")
    joined = landed.join(declared, "upload_id", "left")
    status = (
        F.when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("landed_lines") == F.col("declared_lines"), "complete")
        .when(F.col("landed_lines") < F.col("declared_lines"), "short")
        .otherwise("excess")
    )
    return joined.select("upload_id", "declared_lines", "landed_lines", status.alias("status"))


def arrival_lags(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Valid lines with their trip time, arrival time and lag in whole minutes.

    Arrival is the upload instant read in UTC; the trip time is wall-clock, so
    both become minutes since the epoch without any session zone.
    """
    trips = to_bronze(lines, keep_line_no=True)
    arrived = trips.join(bounded_broadcast(uploads.select("upload_id", "uploaded_at")), "upload_id")
    lag = instant_epoch_minutes(F.col("uploaded_at")) - epoch_minutes_utc(F.col("trip_datetime"))
    return arrived.withColumn("lag_minutes", lag.cast("long"))


def late_arriving_trips(lines: DataFrame, uploads: DataFrame, days: int = 7) -> DataFrame:
    """Valid landed lines that arrived more than ``days`` days after their trip."""
    lags = arrival_lags(lines, uploads)
    return lags.filter(F.col("lag_minutes") > days * 1440).select(
        "upload_id", "line_no", "trip_datetime", "uploaded_at", "lag_minutes"
    )


def partially_ingested_uploads(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Uploads with both stored rows and landed lines, with the counts a repair needs."""
    stored = trips.groupBy("upload_id").agg(F.count("*").alias("stored_rows"))
    landed = with_reasons(lines).groupBy("upload_id").agg(
        F.count("*").alias("landed_lines"), F.count(F.when(F.col("valid"), F.lit(1))).alias("valid_lines")
    )
    return stored.join(landed, "upload_id").select("upload_id", "stored_rows", "landed_lines", "valid_lines")


def approx_lag_percentiles(lines: DataFrame, uploads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival lag per datasource.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    datasource with a large share of lines is summarised map-side.  Its rank
    error is at most ``1 / accuracy`` of the group's size.
    """
    lags = arrival_lags(lines, uploads)
    pct = F.percentile_approx("lag_minutes", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("datasource").agg(F.count("*").alias("n"), pct.alias("_p")).select(
        "datasource", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")
    )
