"""Tell clean documents from cluttered and abusive ones, learning from weak labels.

For each fault there are several cheap signs, and the verdicts of raters where there are
any.  All are unreliable and overlap.  Expectation-maximisation estimates how often each
one fires on faulty and on good documents, over the vote patterns of the whole corpus,
and so the chance that a pattern means a fault.  These chances train a linear scorer on
hashed words, which also judges documents whose fault shows in their words only.

* A null text counts as empty; an empty text is judged by its signs like any other.
* Raters may have judged some documents, or none.  Of repeated verdicts the worst counts.
* Repeated rows get equal results.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import repeat
from operator import eq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripgrid.llm.linear import fit, softmax
from tripgrid.llm.tables import documents, stored
from tripgrid.sources.tables import read_table

DIMS = 1 << 18
#: Documents that the scorer is fitted on, about; up to half of them are rated ones.
SAMPLE = 8_000
FAULTS = ("clutter", "abuse")
#: Insults that are out of place in most texts.
INSULTS = frozenset("clown disgusting dumb fool idiot jerk loser moron pathetic scum stupid trash worthless".split())
SYMBOLS = np.frombuffer(b"#*$%&|<>{}~^", np.uint8)
WORD = re.compile(r"\w+")


def distinct_words(text: str) -> set[str]:
    """The distinct lower-case runs of letters, digits and underscores."""
    pieces = set(text.lower().split())
    whole = set(filter(str.isalnum, pieces))
    return whole.union(WORD.findall(" ".join(pieces - whole)))


def insulting(text: str) -> bool:
    """Whether an insult occurs as a word."""
    lower = text.lower()
    return any(insult in lower for insult in INSULTS) and not INSULTS.isdisjoint(distinct_words(text))


def signs(text: str) -> dict[str, list[bool]]:
    """Which signs of each fault a text shows."""
    words = text.split()
    n, counts = max(len(words), 1), Counter(words)
    raw = text.encode("utf-8", "replace")
    characters = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    # Most words start with a letter or digit, so few are searched to the end.
    no_letters = sum(times for word, times in counts.items() if not word[0].isalnum() and not any(map(str.isalnum, word)))
    return {
        "clutter": [
            characters[SYMBOLS].sum() > 0.02 * len(text),
            sum(map(str.isupper, words)) > 0.5 * n + 2,
            characters[ord("!")] > 0.2 * n,
            sum(map(eq, words, words[1:])) > 0.1 * n,
            max(counts.values(), default=0) > 0.2 * n + 2,
            no_letters > 0.15 * n,
            not words,
            len(zlib.compress(raw, 1)) < 0.2 * len(raw),
        ],
        "abuse": [insulting(text)],
    }


def _packed(fired: list[bool]) -> int:
    return sum(1 << i for i, x in enumerate(fired) if x)


def fault_chances(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance of a fault for each vote pattern, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeller: 1 fired, 0 didn't, -1 had
    no say.  ``counts`` says how many documents show the pattern.
    """
    fired, silent = votes == 1, votes == 0
    chance = np.where(fired.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        logs = []
        for share in (chance * counts, (1 - chance) * counts):
            rate = (share @ fired + 0.1) / (share @ (fired | silent) + 1)
            logs.append(np.log(share.sum() + 1) + fired @ np.log(rate) + silent @ np.log(1 - rate))
        chance = softmax(np.array(logs).T)[:, 0]
    return chance


def _checksums(features: set[str], kind: str) -> list[int]:
    """Checksums of the features, each with the name of its kind before it."""
    return list(map(zlib.crc32, "\n".join(features).encode().split(b"\n"), repeat(zlib.crc32(kind.encode())))) if features else []


def word_features(text: str) -> np.ndarray:
    """Hashed indices of a text's distinct words, their first letters and signs; index 0 is always there.

    The first letters stand for all forms of a word.
    """
    words = distinct_words(text)
    found = _checksums(words, "") + _checksums({w[:4] for w in words if len(w) >= 4}, "first ") + _checksums(
        {f"{fault} {i}" for fault, fired in signs(text).items() for i, x in enumerate(fired) if x}, "sign ")
    return np.unique(np.append(np.array(found, np.int64) % (DIMS - 1) + 1, 0))


def train(docs: DataFrame, ratings: DataFrame) -> dict[str, np.ndarray]:
    """Scorer weights for each fault.  ``ratings`` has ``doc_id`` and a column 0 or 1 for each fault, or null."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [signs(text or "") for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{fault: [_packed(x[fault]) for x in found] for fault in FAULTS}})

    rated = ratings.groupBy("doc_id").agg(*(F.max(fault).cast("int").alias(f"rated_{fault}") for fault in FAULTS))
    votes = stored(docs.select("doc_id", "text").mapInPandas(vote, f"doc_id long, {', '.join(f'{x} int' for x in FAULTS)}")
                   .join(rated, "doc_id", "left"), "votes")
    is_rated = F.coalesce(*(f"rated_{x}" for x in FAULTS)).isNotNull()
    total, n_rated = votes.count(), votes.filter(is_rated).count()
    # Rated documents show faults that no sign knows; the others show what the whole corpus is like.
    from_rated = min(n_rated, SAMPLE // 2)
    share = F.when(is_rated, from_rated / max(n_rated, 1)).otherwise((SAMPLE - from_rated) / max(total - n_rated, 1))
    chosen = stored(votes.filter(F.rand(7) < share).dropDuplicates(["doc_id"]), "sample")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "at": [word_features(text or "").astype("<i4").tobytes() for text in batch["text"]]})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    sample = texts.mapInPandas(extract, "doc_id long, at binary").join(F.broadcast(chosen), "doc_id").toPandas()
    rows = [(at, np.ones(len(at))) for at in (np.frombuffer(x, "<i4") for x in sample["at"])]

    weights = {}
    for fault in FAULTS:
        patterns = votes.groupBy(F.col(fault).alias("fired"), F.coalesce(f"rated_{fault}", F.lit(-1)).alias("rated")).agg(F.count("*").alias("n")).toPandas()
        n_signs = len(signs("")[fault])
        table = np.array([[p >> i & 1 for i in range(n_signs)] + [r] for p, r in zip(patterns["fired"], patterns["rated"])]).reshape(-1, n_signs + 1)
        chances = dict(zip(zip(patterns["fired"], patterns["rated"]), fault_chances(table, patterns["n"].to_numpy(float))))
        targets = np.array([chances[p, r] for p, r in zip(sample[fault], sample[f"rated_{fault}"].fillna(-1).astype(int))])
        weights[fault] = fit(rows, np.stack([1 - targets, targets], axis=1), DIMS, rate=0.1, l1=1.0, passes=5).astype(np.float32)
    return weights


def fault_scores(spark: SparkSession, weights: dict[str, np.ndarray], text: Column) -> Column:
    """The chance of each fault in ``text``, as a struct of ``clutter`` and ``abuse``."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf(", ".join(f"{fault} double" for fault in FAULTS))
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [word_features(x or "") for x in texts]
        return pd.DataFrame({fault: [float(softmax(w[at].sum(axis=0))[1]) for at in found] for fault, w in shared.value.items()},
                            columns=list(FAULTS), dtype=float)

    return score(text)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Raters' verdicts as faults: low quality is clutter, toxic is abuse."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("clutter"), F.col("toxic").alias("abuse"))


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are more likely faulty than not."""
    scores = fault_scores(docs.sparkSession, train(docs, ratings_of(labels)), F.col("text"))
    return docs.filter(F.greatest(*(scores[fault] for fault in FAULTS)) < 0.5)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of each fault and the verdict for every document of the corpus."""
    docs = documents(spark, folder).select("doc_id", "text")
    scores = fault_scores(spark, train(docs, ratings_of(read_table(spark, folder, "labels"))), F.col("text"))
    return docs.select("doc_id", scores.alias("scores")).select(
        "doc_id", *(F.col("scores")[fault].alias(fault) for fault in FAULTS),
        (F.greatest(*(F.col("scores")[fault] for fault in FAULTS)) < 0.5).alias("kept"))
