"""Find passages of benchmark items in documents.

A window of a document as long as the item is compared with the item.  The search has
three steps.  A bitmap of the items' five-word shingles leaves only windows that share
a shingle with some item; no other window can be similar.  A 64-bit SimHash of each
window is cut into blocks, and since a fingerprint within the radius equals the item's
in one block at least, joining on blocks finds every fingerprint within the radius.
Last, the similarity is computed exactly: the shared shingles over all shingles of
both, weighted by their letters.

* Case and white space don't matter.  Null texts are never found.
* Items and documents of fewer than five words are not compared.
* Repeated items are reported one by one, repeated rows of a document once.
* Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripgrid.llm.quality_rules import grams, words_of
from tripgrid.llm.tables import documents, let, stored, with_row_numbers
from tripgrid.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Greatest Hamming distance of two fingerprints that are compared; one block more than that is indexed.
RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)
BITMAP_LONGS = 1 << 12


def simhash(words: Column) -> Column:
    """64-bit SimHash of a text's words: similar texts differ in few bits."""
    votes = lambda hashes: F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda print_, bit: print_.bitwiseOR(
        F.when(F.aggregate(hashes, F.lit(0), lambda total, h: total + F.getbit(h, bit)) * 2 > F.size(hashes),
               F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0).cast("bigint"))))
    return let(F.transform(words, lambda word: F.xxhash64(word)), votes)


def blocks(fingerprint: Column) -> Column:
    """The numbered blocks of a fingerprint."""
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, i * BLOCK_BITS).bitwiseAND(
        F.lit((1 << BLOCK_BITS) - 1).cast("bigint")).alias("bits")) for i in range(RADIUS + 1)))


def weighted_shingles(words: Column) -> Column:
    """The distinct shingles of a text with their number of letters."""
    return let(words, lambda known: F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(known) - SHINGLE + 1), lambda i: let(
        F.slice(known, i, SHINGLE), lambda shingle: F.struct(F.xxhash64(shingle).alias("hash"), F.length(F.array_join(shingle, "")).alias("weight"))))))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle sets."""
    weight = lambda shingles: F.aggregate(shingles, F.lit(0), lambda total, s: total + s["weight"])
    return let(weight(F.array_intersect(a, b)), lambda both: both / (weight(a) + weight(b) - both))


def _bit(shingle: Column, known: Column) -> Column:
    """Whether the bitmap ``known`` has the bit of a shingle."""
    at = F.pmod(shingle, F.lit(64 * BITMAP_LONGS))
    return F.getbit(F.get(known, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: the closest window for each item in each document."""
    items = stored(items.select("item_id", words_of(F.lower("text")).alias("words")).filter(F.size("words") >= SHINGLE)
                   .select("item_id", F.size("words").alias("size"), simhash(F.col("words")).alias("print"), grams(F.col("words"), SHINGLE).alias("hashes"),
                           weighted_shingles(F.col("words")).alias("shingles")), "items")
    shingles = stored(items.select("size", F.posexplode("hashes").alias("offset", "hash")).distinct(), "item-shingles")
    slots = shingles.select(F.pmod("hash", F.lit(64 * BITMAP_LONGS)).alias("slot")).distinct().collect()
    bitmap = np.zeros(64 * BITMAP_LONGS, dtype=np.uint8)
    bitmap[[r["slot"] for r in slots]] = 1
    known = F.lit(np.packbits(bitmap, bitorder="little").view("<i8"))

    # Only documents with a known shingle go on; their numbers hold once they are written.
    hits = lambda hashes: F.filter(F.transform(hashes, lambda h, i: F.struct(i.alias("at"), h.alias("hash"))), lambda hit: _bit(hit["hash"], known))
    met = (docs.select("doc_id", words_of(F.lower("text")).alias("words"))
           .withColumn("hits", let(grams(F.col("words"), SHINGLE), hits)).filter(F.size("hits") > 0))
    met = stored(met.withColumn("row", F.monotonically_increasing_id()), "shared-shingles")
    # Written first: where windows start is little, so it goes to the documents' words, not they to it.
    starts = stored(met.select("row", F.size("words").alias("words_in_all"), F.explode("hits").alias("hit")).join(shingles, F.col("hit.hash") == F.col("hash"))
                    .select("row", "size", F.greatest(F.least(F.col("hit.at") - F.col("offset"), F.col("words_in_all") - F.col("size")), F.lit(0)).alias("start"))
                    .distinct(), "window-starts")
    windows = stored(met.select("row", "doc_id", "words").join(starts, "row")
                     .select("row", "doc_id", "start", "size", F.slice("words", F.col("start") + 1, F.col("size")).alias("words"))
                     .select("row", "doc_id", "start", "size", simhash(F.col("words")).alias("window_print"), weighted_shingles(F.col("words")).alias("window")), "windows")

    index = items.select("item_id", "size", "print", F.explode(blocks(F.col("print"))).alias("key"))
    near = (windows.select("row", "start", "size", "window_print", F.explode(blocks(F.col("window_print"))).alias("key"))
            .join(index, ["size", "key"]).filter(F.bit_count(F.col("print").bitwiseXOR(F.col("window_print"))) <= RADIUS)
            .select("row", "start", "size", "item_id").distinct())
    verified = (near.join(windows, ["row", "start", "size"]).join(items.select("item_id", "shingles").distinct(), "item_id")
                .withColumn("similarity", similarity(F.col("window"), F.col("shingles"))).filter(F.col("similarity") >= SIMILARITY))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "size"))
    return verified.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), F.col("best.size").alias("n_words"), "best.similarity")


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a passage of ``items``."""
    rows = with_row_numbers(docs, "searched")
    found = find_passages(rows.select(F.col("row").alias("doc_id"), "document.text"), items).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(found, "row", "left_anti").select("document.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages found in the documents of the corpus."""
    return find_passages(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark").select("item_id", "text"))
