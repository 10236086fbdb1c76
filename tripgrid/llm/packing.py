"""Pack tokenised documents into sequences of fixed length by minimum bin slack.

How full a sequence gets depends on the lengths in it only, so the search runs on the
number of pieces of each length: at most one count per length up to the capacity,
whatever the corpus size.  For each sequence, the longest remaining length is set and
a bitset of reachable sums finds the combination of the others that leaves least room.
That combination is then used as often as the counts allow.  Spark numbers the pieces
of each length and looks up which sequence each number falls into.

* A marker that the vocabulary adds to its merged tokens, such as ``<|endoftext|>``, is one token.
* A null or empty text is a document of its end token alone.
* Only documents longer than a sequence are cut, and their first piece takes the remainder.
* Repeated rows are packed one by one.  An empty table gives no rows.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripgrid.llm.tables import documents, numbered, stored

CAPACITY = 1024
END_TOKEN = 2
#: How the vocabulary's byte-level tokens split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a worker keeps at most, to encode a frequent word once.
KEPT_WORDS = 500_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering the ids of words.

    No token crosses from a word into the space behind it, so a text can be encoded
    word by word, each with the space before it.  Runs of white space are the
    exception: such a text is encoded as a whole.
    """

    def __init__(self, ranks: bytes):
        merged, added = {}, {}
        for token, rank, *mark in (line.split() for line in ranks.splitlines() if line):
            if mark:
                added[base64.b64decode(token).decode()] = int(rank)
            else:
                merged[base64.b64decode(token)] = int(rank)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, special_tokens=added, mergeable_ranks=merged)
        self.words: dict[str, bytes] = {}
        self.added = list(added)
        self.runs = re.compile(r"\s |^ ")

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        if self.runs.search(text) or text.endswith(" "):
            return self.whole(text)
        first, *rest = text.split(" ")
        ids = list(map(self.words.get, rest))
        if None in ids:
            for i, known in enumerate(ids):
                if known is None:
                    ids[i] = self.words.get(rest[i]) or self.words.setdefault(rest[i], self.whole(" " + rest[i]))
            if len(self.words) > KEPT_WORDS:
                self.words.clear()
        return self.whole(first) + b"".join(ids)


def tokenized_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """The pieces to pack: ``doc_id, piece, start, length, ids``.

    ``vocabulary`` is the content of a rank file, one base64 token and its id a line.
    A third field marks a token that is found in the text as it stands, before any merging.
    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers.
    """
    end = np.array([end_token], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew for each task: kept in the worker, its words would take memory from later jobs.
        encoder = WordEncoder(ranks.value)
        names = ["doc_id", "piece", "start", "length", "ids"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

        for given in batches:
            rows, held = [], 0
            for doc_id, text in zip(given.column(0).to_pylist(), given.column(1)):
                ids = encoder(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a:4 * b]))
                held += len(ids)
                if held > 16_000_000:
                    yield batch(rows)
                    rows, held = [], 0
            yield batch(rows)

    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(encode, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best, given how many there are of each."""
    sums, steps = 1, []
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        steps.append((length, sums))
        left, step = min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            sums |= sums << (step * length)
            left, step = left - step, step * 2
        sums &= (1 << (room + 1)) - 1
        if sums >> room:
            break
    reached, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        copies = 0
        while not before >> reached & 1:
            reached, copies = reached - length, copies + 1
        if copies:
            chosen[length] = copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Which sequences take which pieces: ``(length, first, last, copies, sequence, offset)``.

    Of the pieces of ``length``, numbers ``first`` to ``last`` go in runs of ``copies``
    to the sequences from ``sequence`` on, each run starting at ``offset``.  A
    combination is used until one of its lengths has too few pieces left for it, so the
    list stays short: it depends on the capacity, not on the number of pieces.
    """
    left, used, plan, sequence = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats, offset = min(left[k] // copies for k, copies in chosen.items()), 0
        for length in sorted(chosen, reverse=True):
            copies = chosen[length]
            plan.append((length, used[length], used[length] + copies * repeats - 1, copies, sequence, offset))
            used[length] += copies * repeats
            left[length] -= copies * repeats
            offset += copies * length
            if not left[length]:
                del left[length]
        sequence += repeats
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into as few sequences as found.

    Needs a column ``length`` from 1 to ``capacity``.  Columns named ``sequence_id`` or
    ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
                                F.col("length").cast("int").alias("size"), F.rand(5).alias("place")), "packing")
    counts = {r["size"]: r["n"] for r in rows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity),
                                 "of int, first long, last long, copies long, sequence long, at long")
    ranked = numbered(rows.withColumn("tie", F.xxhash64("row")), sum(counts.values()), ["size"], "place", ["tie"], "rank")
    number = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(plan), (F.col("size") == F.col("of")) & F.col("rank").between(F.col("first"), F.col("last")))
            .select("row.*", (F.col("sequence") + F.floor(number / F.col("copies"))).alias("sequence_id"),
                    (F.col("at") + number % F.col("copies") * F.col("size")).alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids, one row per sequence: ``sequence_id, length, ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A tokenizer's rank file, with the added tokens of the JSON file beside it.

    The folder defaults to the one in ``TOKENIZER_DIR``.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        ranks = file.read().splitlines()
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    return b"\n".join([*ranks, *(b"%s %d added" % (base64.b64encode(token["content"].encode()), token["id"]) for token in added)])


def pack_table(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = tokenized_pieces(docs, read_vocabulary(tokenizer_folder))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the corpus into sequences of 1024 tokens."""
    return pack_table(documents(spark, folder))
