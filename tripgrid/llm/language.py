"""Predict the language of a text from its character n-grams.

Runs of one to three characters are hashed and weighted by TF-IDF.  The document
frequencies cover all training documents.  A sparse multinomial logistic regression is
fitted on a bounded sample of each language, and a temperature, fitted on a part of the
sample held back, turns its scores into calibrated probabilities.

* A text that is null or has no letter gets ``und`` and score 0, as does every text if
  nothing can be learned from.
* Texts are read whole.  Repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripgrid.llm.linear import fit, softmax
from tripgrid.llm.tables import documents

DIMS = 1 << 15
#: Documents of each language that the classifier is fitted on, about.
SAMPLE = 1_500
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed run of one to three characters occurs."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint32)
    pair = code[:-1] * np.uint32(0x9E3779B1) + code[1:]
    runs = np.concatenate([code * np.uint32(0x85EBCA6B), pair * np.uint32(0xC2B2AE35), (pair[:-1] * np.uint32(0x27D4EB2F) + code[2:]) * np.uint32(0x165667B1)])
    return np.bincount(runs >> np.uint32(17), minlength=DIMS)


def features(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's TF-IDF vector, of length 1."""
    counts = gram_counts(text)
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * rarity[at]
    return at, values / max(np.sqrt(values @ values), 1e-9)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The IDF of each hashed n-gram over all of ``texts``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(DIMS, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found += gram_counts(text) > 0
                n += 1
        at = np.flatnonzero(found)
        yield pd.DataFrame({"at": np.append(at, -1), "n": np.append(found[at], n)})

    totals = texts.select("text").mapInPandas(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    n = totals.loc[totals["at"] < 0, "n"].sum()
    known = totals[totals["at"] >= 0]
    frequencies = np.zeros(DIMS)
    frequencies[known["at"].to_numpy()] = known["n"]
    return np.log((n + 1) / (frequencies + 1)) + 0.1


def temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the scores that makes the true classes most likely."""
    tried = np.geomspace(0.02, 10, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def train(labelled: DataFrame, per_language: int = SAMPLE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, IDF and calibrated weights learned from ``text`` and ``lang``."""
    usable = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    rarity = inverse_frequencies(usable)
    if not languages:
        return languages, rarity, np.zeros((DIMS, 0))
    share = F.element_at(F.create_map(*(F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang]))), F.col("lang"))
    sample = usable.filter(F.rand(3) < share).select("text", "lang")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [features(text, rarity) for text in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "at": [a.astype("<i4").tobytes() for a, _ in pairs],
                                "value": [v.astype("<f4").tobytes() for _, v in pairs]})

    got = sample.mapInPandas(extract, "lang string, at binary, value binary").toPandas()
    rows = [(np.frombuffer(a, "<i4"), np.frombuffer(v, "<f4").astype(float)) for a, v in zip(got["at"], got["value"])]
    truth = np.array([languages.index(x) for x in got["lang"]], dtype=int)
    held = np.arange(len(rows)) % 5 == 0
    weights = fit([r for r, h in zip(rows, held) if not h], np.eye(len(languages))[truth[~held]], DIMS)
    if held.any():
        scores = np.array([rows[i][1] @ weights[rows[i][0]] for i in np.flatnonzero(held)])
        weights /= temperature(scores, truth[held])
    return languages, rarity, weights


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages, rarity, weights = shared.value
        for batch in batches:
            found = []
            for text in batch["text"]:
                if not languages or text is None or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                at, values = features(text, rarity)
                chances = softmax(values @ weights[at])
                found.append((languages[int(chances.argmax())], float(chances.max())))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]})

    return docs.select("doc_id", "text").mapInPandas(label, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept out of training: one fold in ``folds``, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds == 0


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of the corpus, learned from four fifths of them."""
    docs = documents(spark, folder)
    model = train(docs.filter(~held_out(F.col("doc_id"), 5)))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "lang_pred", "score")
