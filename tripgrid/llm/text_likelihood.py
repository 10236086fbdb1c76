"""Score texts by a language model that mixes bit predictors.

Three experts give each word's probability.  The first predicts a known word from those
before it.  It codes the word's class, a few bits of its checksum, bit by bit, with short
codes for frequent classes: predictors for the lexicon, for the word before and for the two
words before, hashed into tables of counts over all training text, are combined in the
logistic domain.  Within a class the lexicon's counts decide.  The speller codes words that
training text lacks in the same way, letter by letter, from contexts of one to six letters.
They share the probability of a new word, which is estimated by the share of words seen
once.  The third expert repeats what followed the same word before in the text; it is
trusted as far as it was right so far.

The mixing weights depend on how many contexts were seen before.  Every task learns them
online over all its training data, and a table that adapts the mixed probability to what
was observed; the weights are averaged and the tables added up.

The speller learns from each distinct word once, and judges letters that follow the same
ones together.  Documents are scored in blocks: a block asks for its own distinct words,
and never for the whole lexicon.

* A null text counts as empty, which is an end without words.
* With no training document, the speller alone gives the scores.
* Repeated rows count repeatedly in training and get equal scores.  Other columns are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripgrid.llm.language import held_out
from tripgrid.llm.tables import documents, free_shuffles, stored

#: Documents that are scored together.
BLOCK_ROWS = 8_192
ORDERS = (1, 2, 3, 4, 6)
SLOT_BITS = 20
CHUNKS = 32
#: Words before a word that its class is predicted from; 0 is the lexicon.
WORDS_BEFORE = (0, 1, 2)
CLASS_BITS = 12
TEXT_SLOT_BITS = 21
#: Words, and texts, that are worked on at once.
WORDS_AT_ONCE = 100_000
TEXTS_AT_ONCE = 32
#: Count tables that are added up at once.
TABLES_AT_ONCE = 64
REFINED = 33
SMOOTHING = 0.1

#: The positions that have a certain bit of their code, where each context keeps its counts for it, the bits, and how often each occurs.
Step = tuple[np.ndarray | slice, list[np.ndarray], np.ndarray, np.ndarray | None]


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case, and its end as an empty word."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def chosen(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``values[at]``, for places that need no check."""
    return values.take(at, mode="clip")


def slots_of(contexts: list[np.ndarray], node: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    """Where each context keeps its counts for a node of the code."""
    node = node * np.uint32(0x85EBCA6B)
    return [(((c + node) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - slot_bits)).astype(np.intp) for c in contexts]


def extended(context: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The checksum of a context that reaches back by one more."""
    context = (context + before + np.uint32(1)) * np.uint32(0x9E3779B1)
    return context ^ (context >> np.uint32(15))


def letters_in_context(words: list[bytes]) -> np.ndarray:
    """Each letter of ``words`` in the lowest byte, below it those before it in the word.  A space ends each word."""
    letters = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = letters.copy()
    for back in range(1, max(ORDERS) + 1):
        found |= np.where(place >= back, np.roll(letters, back), 0).astype(np.uint64) << np.uint64(8 * back)
    return found


def decisions(found: np.ndarray, times: np.ndarray | None = None) -> Iterator[Step]:
    """The eight bits of each letter, given in its context."""
    context, contexts = np.zeros(len(found), dtype=np.uint32), []
    for back in range(1, max(ORDERS) + 1):
        context = extended(context, ((found >> np.uint64(8 * back)) & np.uint64(255)).astype(np.uint32))
        if back in ORDERS:
            contexts.append(context)
    letters = (found & np.uint64(255)).astype(np.uint32)
    for bit in range(8):
        node = (letters >> np.uint32(8 - bit)) | np.uint32(1 << bit)
        yield slice(None), slots_of(contexts, node, SLOT_BITS), ((letters >> np.uint32(7 - bit)) & np.uint32(1)).astype(np.intp), times


def class_codes(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A Huffman code for the classes, as numbers and their lengths in bits: frequent ones take few decisions."""
    # What is added to each total keeps the longest code below 32 bits.
    heap = [(total, at, [at]) for at, total in enumerate((totals + totals.sum() / 2 ** 16).tolist())]
    heapq.heapify(heap)
    codes, lengths = np.zeros(len(totals), dtype=np.uint32), np.zeros(len(totals), dtype=np.uint32)
    while len(heap) > 1:
        (rare, _, some), (more, at, others) = heapq.heappop(heap), heapq.heappop(heap)
        codes[others] |= np.uint32(1) << lengths[others]
        some += others
        lengths[some] += 1
        heapq.heappush(heap, (rare + more, at, some))
    return codes, lengths


def successions(words: np.ndarray, code: tuple[np.ndarray, np.ndarray]) -> Iterator[Step]:
    """The bits of the words' classes, over whole texts given as their words' checksums.

    The end of a text has the checksum 0, and no context reaches over it.
    """
    context, contexts, inside = np.zeros(len(words), dtype=np.uint32), [], np.ones(len(words), dtype=bool)
    for back in range(max(WORDS_BEFORE) + 1):
        if back:
            before = np.where(inside, np.roll(words, back), 0).astype(np.uint32)
            inside &= before != 0
            context = extended(context, before)
        contexts.append(context)
    classes = words & np.uint32((1 << CLASS_BITS) - 1)
    codes, left, at, bit = code[0][classes], code[1][classes], np.arange(len(words)), 0
    while len(at):
        left = left - np.uint32(1)
        node = codes >> left
        yield at, slots_of(contexts, (node >> np.uint32(1)) | np.uint32(1 << bit), TEXT_SLOT_BITS), (node & np.uint32(1)).astype(np.intp), None
        more, bit = np.flatnonzero(left), bit + 1
        if len(more) < len(at):
            at, codes, left, contexts = at[more], codes[more], left[more], [c[more] for c in contexts]


def spellings(batch: pd.DataFrame) -> Iterator[Iterator[Step]]:
    """The decisions that spell the ``word`` rows, each different one once."""
    for start in range(0, len(batch), WORDS_AT_ONCE):
        found, times = np.unique(letters_in_context(batch["word"].iloc[start:start + WORDS_AT_ONCE].tolist()), return_counts=True)
        # In the order of their numbers, neighbours would be alike, which misleads whoever learns from them in turn.
        mixed = np.argsort(found * np.uint64(0x9E3779B97F4A7C15))
        yield decisions(found[mixed], times[mixed])


def wordings(code: tuple[np.ndarray, np.ndarray]) -> Callable[[pd.DataFrame], Iterator[Iterator[Step]]]:
    """Finds the decisions that the running words of the ``text`` rows take."""
    def read(batch: pd.DataFrame) -> Iterator[Iterator[Step]]:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            words = [word for text in batch["text"].iloc[start:start + TEXTS_AT_ONCE] for word in tokens(text)]
            yield successions(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)), code)
    return read


def packed(counts: np.ndarray) -> bytes:
    """Counts as compressed bytes; the upper bytes, which are mostly 0, stand together."""
    return zlib.compress(np.minimum(counts, 2 ** 32 - 1).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def count_bits(rows: DataFrame, read: Callable, inputs: int, slot_bits: int) -> np.ndarray:
    """How often each slot of each context saw a 0 and a 1, over all that ``read`` finds in the rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((inputs, 2 << slot_bits), dtype=np.uint32)
        for batch in batches:
            for steps in read(batch):
                for _, slots, bits, times in steps:
                    for own, at in zip(counts, slots):
                        np.add.at(own, 2 * at + bits, np.uint32(1) if times is None else times.astype(np.uint32))
        if counts.any():
            yield pd.DataFrame({"part": TaskContext.get().partitionId(), "chunk": range(CHUNKS),
                                "counts": [packed(part) for part in np.array_split(counts.ravel(), CHUNKS)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(unpacked(x).astype(np.int64) for x in parts["counts"])
        return pd.DataFrame({"part": parts["part"][:1] // TABLES_AT_ONCE, "chunk": parts["chunk"][:1], "counts": [packed(total)]})

    kind = "part int, chunk int, counts binary"
    found = rows.mapInPandas(count, kind)
    # Added up in two levels, so that no task holds the tables of all others.
    found = found.groupBy("chunk", F.floor(F.col("part") / TABLES_AT_ONCE)).applyInPandas(add, kind)
    found = found.groupBy("chunk").applyInPandas(add, kind).toPandas().sort_values("chunk")
    if found.empty:
        return np.zeros((inputs, 1 << slot_bits, 2), dtype=np.float32)
    return np.concatenate([unpacked(x).astype(np.float32) for x in found["counts"]]).reshape(inputs, -1, 2)


def repeated(ids: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """``logs`` of the probabilities of a text's words, mixed with the guess that each follows its predecessor as it did last time."""
    order = np.argsort(ids[:-1], kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    last = np.full(len(ids), -1)
    last[order[1:][same] + 1] = order[:-1][same] + 1
    guessed = np.flatnonzero(last >= 0)
    right = ids[last[guessed]] == ids[guessed]
    trust = np.empty(len(guessed))
    # A guess after a right one continues a repetition; the two cases are counted apart.
    going_on = np.concatenate([[False], right[:-1]])[:len(right)]
    for case, hits, misses in ((False, 0.02, 1.0), (True, 0.2, 0.4)):
        of = going_on == case
        before = np.cumsum(right[of]) - right[of]
        trust[of] = (before + hits) / (np.arange(of.sum()) + hits + misses)
    mixed = logs.copy()
    mixed[guessed] = np.logaddexp(np.log(1 - trust) + logs[guessed], np.where(right, np.log(trust), -np.inf))
    return mixed


def predictions(counts: np.ndarray) -> np.ndarray:
    """What each slot predicts, stretched to the logistic domain; 0 where nothing was seen."""
    zeros, ones = counts[..., 0], counts[..., 1]
    found = np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2)))
    # A slot that saw as many zeros as ones differs from one that saw nothing.
    return np.where((found == 0) & (ones > 0), np.float32(1e-6), found)


def predictions_without_own(counts: np.ndarray) -> np.ndarray:
    """The same for each slot and bit, with one occurrence of that bit left out."""
    return np.stack([predictions(np.maximum(counts - np.eye(2, dtype=np.float32)[bit], 0)) for bit in (0, 1)], axis=-1).reshape(len(counts), -1)


class Mixer:
    """Mixes bit predictors for a code of up to ``steps`` bits; learns its weights online."""

    def __init__(self, table: np.ndarray, steps: int):
        self.table = table
        self.weights = np.full((steps, len(table), len(table) + 1), 1.5 / len(table), dtype=np.float32)
        self.seen = np.zeros((steps, REFINED, 2))

    def inputs(self, slots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """The predictions, and the gate: how many contexts were seen."""
        found = [chosen(own, at) for own, at in zip(self.table, slots)]
        return found, sum((x != 0).view(np.int8) for x in found).astype(np.intp)

    def mixed(self, step: int, inputs: list[np.ndarray], gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed probability of a 1, and its level of confidence."""
        total = sum(x * chosen(own, gate) for x, own in zip(inputs, self.weights[step]))
        np.clip(total, np.float32(-11.5), np.float32(11.5), out=total)
        return squash(total), np.clip(np.rint(total * np.float32(2)).astype(np.intp) + REFINED // 2, 0, REFINED - 1)

    def learn(self, steps: Iterator[Step], rate: float = 0.01, at_once: int = 8192) -> int:
        """Learn from the decisions of a code, and return how many first ones there were."""
        first = 0
        for step, (_, slots, all_bits, all_times) in enumerate(steps):
            first = first or (len(all_bits) if all_times is None else int(all_times.sum()))
            inputs, gates = self.inputs([2 * at + all_bits for at in slots])
            for start in range(0, len(all_bits), at_once):
                part = slice(start, start + at_once)
                x, gate, bits, times = [own[part] for own in inputs], gates[part], all_bits[part], None if all_times is None else all_times[part]
                p, level = self.mixed(step, x, gate)
                n = np.bincount(gate, minlength=len(inputs) + 1)
                errors = (bits - p) * chosen(rate / np.sqrt(np.maximum(n, 1)), gate)
                if times is not None:
                    errors *= times / times.mean()
                for own, column in zip(self.weights[step], x):
                    own += np.bincount(gate, errors * column, len(inputs) + 1)
                self.seen[step] += np.bincount(2 * level + bits, times, 2 * REFINED).reshape(-1, 2)
        return first

    def log(self, steps: Iterator[Step], codes: int) -> np.ndarray:
        """The log probability of each of so many codes."""
        total = np.ones(codes)
        for step, (at, slots, bits, _) in enumerate(steps):
            p, level = self.mixed(step, *self.inputs(slots))
            # Moved towards what was observed at this level of confidence.
            weight = 1 / (self.seen[step].sum(axis=1) + 20)
            p = chosen(self.seen[step][:, 1] * weight, level) + chosen(20 * weight, level) * p
            # The probability of a 1 or a 0, whichever the bit is.
            total[at] *= np.abs(1 - bits - p)
        return np.log(total)


def trained_mixer(rows: DataFrame, read: Callable, inputs: int, slot_bits: int, steps: int) -> Mixer:
    """A mixer whose counts, weights and refinements come from all that ``read`` finds in the rows."""
    counts = count_bits(rows, read, inputs, slot_bits)
    mixer = Mixer(predictions(counts), steps)
    shared = rows.sparkSession.sparkContext.broadcast(predictions_without_own(counts))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, n = Mixer(shared.value, steps), 0
        for batch in batches:
            n += sum(map(own.learn, read(batch)))
        if n:
            values = np.concatenate([own.weights.ravel() * float(n), own.seen.ravel(), [n]])
            yield pd.DataFrame({"at": range(len(values)), "value": values})

    learned = rows.mapInPandas(learn, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    if len(learned):
        values = learned.sort_values("at")["value"].to_numpy()
        mixer.weights = (values[:mixer.weights.size].reshape(mixer.weights.shape) / values[-1]).astype(np.float32)
        mixer.seen = values[mixer.weights.size:-1].reshape(mixer.seen.shape)
    shared.destroy()
    free_shuffles(rows.sparkSession)
    return mixer


def spelling_logs(speller: Mixer, words: list[bytes]) -> np.ndarray:
    """The log probability of each word's spelling."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    found = letters_in_context(words)
    return np.add.reduceat(speller.log(decisions(found), len(found)), np.cumsum(lengths) - lengths)


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Token counts, the smoothed unigram score, the model's score and its bits per byte, for every row."""
    spark = docs.sparkSession
    row = F.monotonically_increasing_id()
    # The row number holds the partition in its upper bits, so a block stays within one.
    blocks = stored(docs.select(F.floor(row / BLOCK_ROWS).alias("block"), F.col("doc_id").cast("long"),
                                held_out(F.col("doc_id"), folds).alias("held_out"), "text"), "blocks", "zstd")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, words, trained = None, set(), Counter()

        def counted() -> pd.DataFrame:
            new = list(words - trained.keys())
            return pd.DataFrame({"block": block, "word": [*trained, *new], "trained": [*trained.values(), *[0] * len(new)]})

        for batch in batches:
            for of, held, text in zip(batch["block"], batch["held_out"], batch["text"]):
                if of != block:
                    if block is not None:
                        yield counted()
                    block, words, trained = of, set(), Counter()
                (words if held else trained).update(tokens(text))
        if block is not None:
            yield counted()

    # A block that two tasks read asks twice for some words, and gets the same answer.
    asked = blocks.select("block", "held_out", "text").mapInPandas(count, "block long, word binary, trained long")
    same = Window.partitionBy("word").orderBy("block")
    everywhere = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    asked = stored(asked.select("block", "word", F.sum("trained").over(everywhere).alias("trained"),
                                (F.row_number().over(same) == 1).alias("first")), "lexicon", "zstd")
    free_shuffles(spark)
    lexicon = asked.filter("first and trained > 0")
    totals, once = np.zeros(1 << CLASS_BITS), 0
    v = 0
    for at, total, words, single in (lexicon.groupBy(F.crc32("word").bitwiseAND(F.lit((1 << CLASS_BITS) - 1)).alias("class"))
                                     .agg(F.sum("trained"), F.count("*"), F.count_if(F.col("trained") == 1)).collect()):
        totals[at], v, once = total, v + words, once + single
    n = int(totals.sum())
    new, code = (once + 1) / (n + 1), class_codes(totals + 1)

    speller = spark.sparkContext.broadcast(trained_mixer(lexicon.select("word"), spellings, len(ORDERS), SLOT_BITS, 8))
    follower = spark.sparkContext.broadcast(trained_mixer(
        blocks.filter("not held_out").select("text"), wordings(code), len(WORDS_BEFORE), TEXT_SLOT_BITS, int(code[1].max())))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(spelled=spelling_logs(speller.value, batch["word"].tolist()))

    kind = "block long, word binary, trained long, spelled double"
    asked = asked.select("block", "word", "trained")
    words = asked.filter("trained > 0").withColumn("spelled", F.lit(0.0)).union(asked.filter("trained = 0").mapInPandas(spell, kind))

    def score(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        at = dict(zip(known["word"], range(len(known))))
        trained = known["trained"].to_numpy()
        codes = np.fromiter(map(zlib.crc32, known["word"]), np.uint32, len(known))
        base = np.log10((trained + SMOOTHING) / (n + SMOOTHING * (v + 1)))
        # A known word is its class's share of what follows, and its own share of the class; a new one is spelled.
        share = np.where(trained > 0, np.log1p(-new) if new < 1 else 0, np.log(new) + known["spelled"])
        share += np.log(np.maximum(trained, 1) / np.where(trained > 0, totals[codes & np.uint32((1 << CLASS_BITS) - 1)], 1))
        rows = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts.iloc[start:start + TEXTS_AT_ONCE]
            found = [tokens(text) for text in some["text"]]
            all_ids = np.fromiter((at[word] for words in found for word in words), np.int64)
            logs = share[all_ids] + np.where(trained[all_ids] > 0, follower.value.log(successions(codes[all_ids], code), len(all_ids)), 0)
            ends = np.cumsum([len(words) for words in found])[:-1]
            for doc_id, held, words, ids, own in zip(some["doc_id"], some["held_out"], found, np.split(all_ids, ends), np.split(logs, ends)):
                total = float(repeated(ids, own).sum())
                rows.append((doc_id, held, len(ids), int((trained[ids] > 0).sum()), n, float(base[ids].sum()), total / np.log(10),
                             -total / np.log(2) / (sum(map(len, words)) + len(words))))
        return pd.DataFrame(rows, columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    return blocks.groupBy("block").cogroup(words.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document of the corpus, learned from nine tenths of them."""
    return score_texts(documents(spark, folder))
