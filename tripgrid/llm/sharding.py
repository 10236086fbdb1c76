"""Deal documents into shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seed and ranked.  Rank over source size
gives each row a fraction between 0 and 1, and sorting all rows by that fraction
interleaves the sources in proportion.  Cutting the sorted rows into equal runs gives
shards whose row counts differ by one at most and which all match the mixture.

* A null source is a source of its own; a null text counts as empty.
* Repeated rows are dealt one by one, like any others.
* With fewer rows than shards, some shards stay empty.
* The same seed, files and split settings give the same shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripgrid.llm.tables import documents, numbered, stored

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16


def interleave(rows: DataFrame, shards: int, source: str = "source", seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    An input column named ``shard`` or ``slot`` is replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    dealt = stored(rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(source).alias("source"),
                               F.rand(seed).alias("place")), "sharding")
    total = dealt.count()
    tie = F.xxhash64("row")
    ranked = numbered(dealt.withColumn("tie", tie), total, ["source"], "place", ["tie"], "rank")
    sizes = dealt.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("size"))
    # Sources of one row each would all lie at the same fraction; each source starts a little later by its name.
    shift = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / (1 << 20)
    spread = (ranked.join(sizes, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("fraction", (F.col("rank") + shift) / F.col("size")))
    placed = numbered(spread.select("row", "fraction", "place", "tie"), total, [], "fraction", ["place", "tie"], "position")
    shard = F.expr(f"(position * {shards}) div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("position") - start)
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard, slot, size and checksum of every document, by even row counts."""
    text = F.coalesce("text", F.lit(""))
    digests = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "source")
    return interleave(digests, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
