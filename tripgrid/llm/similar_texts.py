"""Group documents whose sets of word shingles are similar, losing no link.

Two sets of Jaccard similarity ``t`` or more share most of their shingles.  With all
shingles in one order, the first that they share stands near the start of both.  So only
the start of each set is looked at, and documents that share a shingle there meet at the
smallest of them, their hub; whoever is similar to another meets it at some hub.  Any
order will do.  Here common shingles come last, so that a phrase found in many texts
doesn't bring them together.

Most members of a group of near copies are linked by comparing each with the hub alone.
Where members stay apart, their sets are arranged in signature trees: a node holds the
bitmap of all shingles below it and the range of set sizes.  Two trees are walked
together, and a pair of nodes whose bitmaps and sizes allow too small an overlap is cut
off with all below.  Pairs that other links connect already are passed over.

* Equal sets are compared once, so thousands of exact copies cost no more than one.
* A text shorter than a shingle is one shingle of all its words.
* A null text or one without words has no shingle, links with nothing and is its own group.
* Repeated rows get equal results.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import product
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, Window
from xxhash import xxh3_64_intdigest

from tripgrid.llm.components import components
from tripgrid.llm.tables import PassingTables, documents, free_shuffles, stored, with_row_numbers

#: Members of a hub that one task compares with as many others.
CHUNK = 512
#: Bits of a node's bitmap, children of a node, and sets in a leaf.
BITMAP_BITS = 2048
#: Most bits of a set's own bitmap; up to this, it has two or more for each shingle.
MOST_BITS = 1 << 15
FANOUT = 8
LEAF = 64
#: Sets that may be on the move at once, as a share of all stored ones.
MOVED = 0.5
#: Buckets in which shingles are counted to tell common ones from rare ones.
BUCKETS = 1 << 22


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of ``size`` words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes lower and split ASCII only
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = _mix(runs + hashes[i:len(words) - size + 1 + i])
    return np.unique(runs)


def starting_shingles(found: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The shingles at the start of a sorted set, of which similar sets share one at least.

    The order is by the level of a shingle's bucket, then by its hash.
    """
    # A similar set holds at least ``percent`` hundredths of these, so one of the others or the next.
    n = len(found) + 1 - -(-percent * len(found) // 100)
    return found[np.argsort(levels[found % np.uint64(len(levels))], kind="stable")[:n]] if len(found) else found


class Node:
    """A node of a signature tree over sets, given in order of size."""

    def __init__(self, members: list[int], sets: list[np.ndarray]):
        self.members, self.children = members, []
        self.sizes = np.array([len(sets[m]) for m in members])
        if len(members) > LEAF:
            step = -(-len(members) // FANOUT)
            self.children = [Node(members[i:i + step], sets) for i in range(0, len(members), step)]
            self.bits = np.bitwise_or.reduce([c.bits for c in self.children])
            self.spare = max(c.spare for c in self.children)
        else:
            self.rows, self.found = np.repeat(np.arange(len(members)), self.sizes), np.concatenate([sets[m] for m in members])
            bits = np.zeros((len(members), BITMAP_BITS), dtype=bool)
            bits[self.rows, self.found % np.uint64(BITMAP_BITS)] = True
            self.bits = np.packbits(bits.any(axis=0))
            # Shingles that share a bit with another of their set.
            self.spare = int((self.sizes - bits.sum(axis=1)).max())

    def holds(self, wanted: np.ndarray) -> np.ndarray:
        """Which members have which of the sorted shingles ``wanted``, as a matrix of 0 and 1."""
        at = np.minimum(np.searchsorted(wanted, self.found), len(wanted) - 1)
        hit = wanted[at] == self.found
        held = np.zeros((len(self.members), len(wanted)), dtype=np.float32)
        held[self.rows[hit], at[hit]] = 1
        return held


def tree_links(sets: list[np.ndarray], left: list[int], right: list[int], groups: list[int], percent: int) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` that join sets of different ``groups``."""
    parent = {g: g for g in groups}

    def root(i: int) -> int:
        g = groups[i]
        while parent[g] != g:
            parent[g] = g = parent[parent[g]]
        return g

    size = lambda i: len(sets[i])
    links, open_pairs = [], [(Node(sorted(left, key=size), sets), Node(sorted(right, key=size), sets))]
    while open_pairs:
        a, b = open_pairs.pop()
        overlap = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.spare, b.spare)
        if (100 * a.sizes[-1] < percent * b.sizes[0] or 100 * b.sizes[-1] < percent * a.sizes[0]
                or (100 + percent) * overlap < percent * (a.sizes[0] + b.sizes[0])):
            continue
        if a.children or b.children:
            open_pairs += [(x, y) for x in a.children or [a] for y in b.children or [b]]
            continue
        shared = np.intersect1d(a.found, b.found)
        if len(shared):
            both = a.holds(shared) @ b.holds(shared).T
            for i, j in np.argwhere(100 * both >= percent * (a.sizes[:, None] + b.sizes - both)).tolist():
                i, j = a.members[i], b.members[j]
                if root(i) != root(j):
                    parent[root(i)] = root(j)
                    links.append((i, j))
    return links


def signature(found: np.ndarray) -> np.ndarray:
    """The bitmap of a shingle set as 64-bit numbers.

    Large sets have wider bitmaps, as a full one would tell nothing.  Widths are powers of
    two, so a narrow bitmap, repeated, can be laid over a wide one.
    """
    bits = np.zeros(min(max(BITMAP_BITS, 1 << (2 * len(found)).bit_length()), MOST_BITS), dtype=bool)
    bits[found % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def set_key(found: np.ndarray) -> int:
    """The hash of a shingle set, as a signed number."""
    return int(_mix(found).sum(dtype=np.uint64).view(np.int64))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, key``: the size and the hash of each document's set.

    Further rows have a ``bucket``, and how many shingles of one task's sets fall into it.
    Only buckets well above a task's average are listed.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: pa.Array, *numbers: np.ndarray | None) -> pa.RecordBatch:
            columns = [pa.nulls(len(ids), pa.int64()) if n is None else pa.array(n, pa.int64()) for n in numbers]
            return pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "n_shingles", "key", "bucket", "held"])

        counts = np.zeros(BUCKETS, dtype=np.int32)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch.slice(first, 1000)
                sets = [shingles(text.as_py(), size) for text in some.column(1)]
                np.add.at(counts, (np.concatenate(sets) % np.uint64(BUCKETS)).astype(np.int64), 1)
                yield rows(some.column(0), np.array(list(map(len, sets))), np.array(list(map(set_key, sets))), None, None)
        # More than chance puts into a bucket.
        common = np.flatnonzero(counts > counts.mean() + 4 * np.sqrt(counts.mean()) + 2)
        yield rows(pa.nulls(len(common), pa.int64()), None, None, common, counts[common])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n_shingles long, key long, bucket long, held long")


def bucket_levels(counted: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are, by powers of two; ``counted`` is from :func:`shingle_sets`."""
    common = counted.filter("bucket is not null").groupBy("bucket").agg(F.ceil(F.log2(F.sum("held"))).cast("int").alias("level")).toPandas()
    levels = np.zeros(BUCKETS, dtype=np.uint8)
    levels[common["bucket"].to_numpy(dtype=np.int64)] = common["level"]
    return levels


def set_starts(docs: DataFrame, size: int, percent: int, levels: np.ndarray, share: int = 0, shares: int = 1) -> DataFrame:
    """``key, shingle``: the :func:`starting_shingles` of each set that belong to one of ``shares``.

    Of equal sets in one task only the first has any, so copies don't meet in their thousands.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for first in range(0, len(batch), 500):
                sets = {set_key(s): s for text in batch.column(0).slice(first, 500) if len(s := shingles(text.as_py(), size))}
                new = {key: starting_shingles(s, levels, percent) for key, s in sets.items() if key not in seen}
                seen.update(new)
                keys = np.repeat(np.fromiter(new, np.int64, len(new)), list(map(len, new.values())))
                values = np.concatenate([np.empty(0, np.uint64), *new.values()])
                own = values % np.uint64(shares) == share
                yield pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(values[own].view(np.int64))], names=["key", "shingle"])

    return docs.select("text").mapInArrow(read, "key long, shingle long")


def sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``key, set`` of the documents whose ids are in ``wanted``, with a bitmap of the set.

    ``spare`` is the number of shingles that share a bit with another, and ``n`` the set's size.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, size) for text in batch["text"]]
            bits = list(map(signature, sets))
            yield pd.DataFrame({"key": np.array([_mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                                "set": [s.view(np.int64) for s in sets], "bits": bits,
                                "spare": [len(s) - int(np.bitwise_count(b.view(np.uint64)).sum()) for s, b in zip(sets, bits)], "n": list(map(len, sets))})

    return docs.join(wanted, "doc_id", "left_semi").select("text").mapInPandas(read, "key long, set array<long>, bits array<long>, spare long, n long")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, passes: int = 1) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to, for every row.

    Documents link when their shingle sets have a Jaccard similarity of ``percent``
    hundredths or more.  With more ``passes`` the texts are read as many times, and each
    pass shuffles its share of the shingles: less disk for more computing.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    counted = stored(shingle_sets(docs, size), "shingle-sets")
    sets, levels = counted.filter("bucket is null").select("doc_id", "n_shingles", "key"), bucket_levels(counted)
    with PassingTables(spark) as passing:
        met = []
        for share in range(passes):
            # The shingles are many times as many as the texts, so they are only shuffled, never stored.
            hub = F.min("key").over(Window.partitionBy("shingle"))
            starts = set_starts(docs, size, percent, levels, share, passes)
            met.append(passing.stored(starts.select("key", hub.alias("hub")).filter("key <> hub").distinct(), "meetings"))
            free_shuffles(spark)
        meetings = met[0] if passes == 1 else passing.stored(reduce(DataFrame.union, met).distinct(), "all-meetings")
        links = stored(_links(docs, sets, meetings, size, percent, passing), "links")
    free_shuffles(spark)

    grouped = components(links)
    known = sets.filter("n_shingles > 0").select("doc_id", "key").join(grouped, F.col("key") == F.col("node"), "left").select(
        "doc_id", "key", F.coalesce("component", "key").alias("component"))
    least = known.groupBy("component").agg(F.min("doc_id").alias("least"))
    # One row for each set: copies would make this join as uneven as they are many.
    of_set = grouped.join(least, "component").select(F.col("node").alias("key"), F.col("least").alias("in_group"))
    copies = sets.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("in_copies"))
    return (sets.select("doc_id", "n_shingles", "key").join(copies.join(of_set, "key", "left"), "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
                F.coalesce("in_group", "in_copies")).alias("component_id")))


def _links(docs: DataFrame, sets: DataFrame, meetings: DataFrame, size: int, percent: int, passing: PassingTables) -> DataFrame:
    """``a, b``: links that connect all similar sets among those that meet."""
    # Lists of ids and keys are stored before they meet texts or sets: Spark then knows their
    # size, and as long as that is small it moves them instead of the texts.
    involved = meetings.select("key").union(meetings.select("hub")).distinct()
    first = sets.join(involved, "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    first = passing.stored(first.select("doc_id").distinct(), "first-ids")
    full = passing.stored(sets_of(docs, first, size).withColumn("at", F.monotonically_increasing_id()), "full-sets")
    # Rows that repeat an id can bring a set again.
    again = full.select("key", "at").join(full.groupBy("key").agg(F.min("at").alias("first")), "key").filter("at > first")
    full = full.join(passing.stored(again.select("at"), "repeated-sets"), "at", "left_anti").drop("at")
    free_shuffles(docs.sparkSession)

    # Bitmaps first: they tell most pairs apart at a fraction of the sets' size.
    light = full.select("key", "bits", "spare", "n")
    hub_light = light.select(F.col("key").alias("hub"), *(F.col(c).alias(f"hub_{c}") for c in ("bits", "spare", "n")))
    shared = lambda wide, narrow: F.aggregate(F.transform(wide, lambda x, i: F.bit_count(x.bitwiseAND(F.get(narrow, i % F.size(narrow))))),
                                              F.lit(0), lambda total, n: total + n)
    wider = F.size("bits") - F.size("hub_bits")
    most = (F.when(wider >= 0, shared("bits", "hub_bits")).otherwise(shared("hub_bits", "bits"))
            + F.when(wider > 0, F.col("spare")).when(wider < 0, F.col("hub_spare")).otherwise(F.least("spare", "hub_spare")))
    both = F.col("n") + F.col("hub_n")
    possible = (meetings.join(light, "key").join(hub_light, "hub").filter(100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))
                .filter((100 + percent) * most >= percent * both).select("key", "hub", both.alias("n")))
    possible = passing.stored(possible, "possible-links")

    def close(some: DataFrame) -> DataFrame:
        hubs = full.select(F.col("key").alias("hub"), F.col("set").alias("hub_set")).join(some.select("hub").distinct(), "hub", "left_semi")
        both = F.size(F.array_intersect("set", "hub_set"))
        return (some.join(full.select("key", "set"), "key").join(hubs, "hub").withColumn("both", both)
                .filter(100 * F.col("both") >= percent * (F.size("set") + F.size("hub_set") - F.col("both")))
                .select(F.col("key").alias("a"), F.col("hub").alias("b")))

    links = in_shares(possible, ["key", "hub"], full, close, passing, "hub-links")
    return links.union(_links_apart(meetings, full, components(links), percent, passing))


def in_shares(rows: DataFrame, by: list[str], full: DataFrame, compare: Callable[[DataFrame], DataFrame],
              passing: PassingTables, label: str) -> DataFrame:
    """The links that ``compare`` finds in ``rows``, which it joins with the sets in ``full``.

    A set moves once for each row that needs it, and ``n`` is the number of shingles that a
    row moves.  So that this fits the disks however often sets are needed, the rows are
    dealt into shares, one after the other.  Rows equal in ``by`` stay together.
    """
    moved, held = (table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] for table in (rows, full))
    shares = max(1, ceil(moved / (MOVED * max(held, 1))))
    found = []
    for share in range(shares):
        own = rows.filter(F.pmod(F.xxhash64(*by), F.lit(shares)) == share).drop("n")
        found.append(passing.stored(compare(own), label))
        free_shuffles(rows.sparkSession)
    return reduce(DataFrame.union, found)


def _links_apart(meetings: DataFrame, full: DataFrame, linked: DataFrame, percent: int, passing: PassingTables) -> DataFrame:
    """Links of members that no link to a hub connects with the others at that hub."""
    group = lambda key, name: F.coalesce("component", key).alias(name)
    members = meetings.union(meetings.select(F.col("hub"), F.col("hub")).distinct())
    members = members.join(linked, F.col("key") == F.col("node"), "left").select("hub", "key", group("key", "group"))
    members = members.join(linked, F.col("hub") == F.col("node"), "left").select("hub", "key", "group", group("hub", "hub_group"))
    apart = F.col("group") != F.col("hub_group")
    # Every member apart meets every member; large hubs are dealt over several tasks.
    sizes = members.groupBy("hub").agg(F.count("*").alias("n"), F.count_if(apart).alias("n_apart")).filter("n_apart > 0 and n > 2")
    chunks = lambda n: F.ceil(F.col(n) / CHUNK).cast("int")
    rows = members.join(sizes, "hub").withColumns({"all_chunks": chunks("n"), "apart_chunks": chunks("n_apart")})
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.select("hub", "key", "group", own("all_chunks").alias("i"), every("apart_chunks").alias("j"), F.lit(False).alias("apart"))
    right = rows.filter(apart).select("hub", "key", "group", every("all_chunks").alias("i"), own("apart_chunks").alias("j"), F.lit(True).alias("apart"))

    def viable(batch: pd.DataFrame) -> pd.DataFrame:
        """The members whose bitmap allows a link with some member of another group."""
        n, spare, group, side = (batch[c].to_numpy() for c in ("n", "spare", "group", "apart"))
        width, can = batch["bits"].map(len).to_numpy(), np.zeros(len(batch), dtype=bool)
        for of_a, of_b in product(np.unique(width), repeat=2):
            a, b, wide = np.flatnonzero(~side & (width == of_a)), np.flatnonzero(side & (width == of_b)), max(of_a, of_b)
            if not len(a) or not len(b) or 100 * n[a].max() < percent * n[b].min() or 100 * n[b].max() < percent * n[a].min():
                continue
            x, y = (np.tile(np.unpackbits(np.stack(batch["bits"].iloc[rows].to_numpy()).astype(np.int64).view(np.uint8), axis=1).astype(np.float32),
                            wide // own) for rows, own in ((a, of_a), (b, of_b)))
            most = x @ y.T + (np.minimum(spare[a][:, None], spare[b]) if of_a == of_b else spare[a][:, None] if of_a > of_b else spare[b])
            near = (((100 + percent) * most >= percent * (n[a][:, None] + n[b])) & (group[a][:, None] != group[b])
                    & (100 * np.minimum(n[a][:, None], n[b]) >= percent * np.maximum(n[a][:, None], n[b])))
            can[a[near.any(axis=1)]] = can[b[near.any(axis=0)]] = True
        return batch[can][["hub", "key", "group", "i", "j", "apart", "n"]]

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(s, dtype=np.int64).view(np.uint64) for s in batch["set"]]
        sides = [np.flatnonzero(batch["apart"] == side).tolist() for side in (False, True)]
        found = tree_links(sets, *sides, batch["group"].tolist(), percent) if all(sides) else []
        keys = batch["key"].to_numpy()
        return pd.DataFrame({"a": keys[[i for i, _ in found]], "b": keys[[j for _, j in found]]}, dtype="int64")

    # A small table of sets can mean much comparing, so its size must not decide how many tasks share it.
    tasks = int(full.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "hub long, key long, group long, i int, j int, apart boolean, n long"
    members = (left.union(right).join(full.select("key", "bits", "spare", "n"), "key").repartition(tasks, "hub", "i", "j")
               .groupBy("hub", "i", "j").applyInPandas(viable, kind))

    def linked_trees(some: DataFrame) -> DataFrame:
        dealt = some.join(full.select("key", "set"), "key").repartition(tasks, "hub", "i", "j")
        return dealt.groupBy("hub", "i", "j").applyInPandas(compare, "a long, b long")

    return in_shares(passing.stored(members, "viable"), ["hub", "i", "j"], full, linked_trees, passing, "tree-links")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar ones, the one of smallest id; rows without an id come last."""
    rows = with_row_numbers(docs, "near-copies")
    groups = similar_groups(rows.select(F.col("row").alias("doc_id"), "document.text"), passes=2).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.join(rows.select("row", "document.doc_id"), "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    # Stored, so that Spark knows its size and sends it to the texts if it is small.
    dropped = stored(rows.select("row").join(kept, "row", "left_anti"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(documents(spark, folder), size=3, percent=90)
