"""Keep documents whose wording is closer to a trusted corpus than to noise.

Words and word pairs are hashed to a fixed number of buckets.  Two multinomials are
counted over them: one on the documents that raters trust, one on the whole corpus.
A document's score is the mean log-likelihood ratio of its n-grams between the two, so
long and short texts compare.  Plain rules on length and repetition come first.

The threshold comes from the trusted documents: all but one in a hundred of them pass.
Each is scored for this without its own part of the trusted counts, as a new document
would be, so the threshold fits the corpus and the number of trusted documents.

* Without trusted documents, the plain rules alone decide.
* A null text counts as empty.  Texts of few words fail the rules.
* A document without n-grams scores 0.
* Repeated rows get equal results.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripgrid.llm.tables import documents, let, stored
from tripgrid.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 13
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Parts that the trusted documents are dealt into; each is scored by the counts of the others.
PARTS = 5
#: Share of the trusted documents that score below the threshold.
TRUSTED_BELOW = 0.01


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def grams(words: Column, size: int) -> Column:
    """64-bit hashes of the runs of ``size`` words, in order."""
    # Bound once: the optimiser may put the split of the text in place of ``words``, for every run.
    return let(words, lambda known: F.when(
        F.size(known) >= size,
        F.transform(F.sequence(F.lit(1), F.size(known) - size + 1), lambda i: F.xxhash64(F.slice(known, i, size)))).otherwise(
        F.array().cast("array<bigint>")))


def repeated_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words inside runs of ``size`` words that occur twice or more in the text."""
    def starts(sorted_runs: Column) -> Column:
        # After sorting, equal runs stand side by side.
        return F.array_sort(F.transform(F.filter(sorted_runs, lambda run, i: (
            (F.get(sorted_runs, i + 1)["run"] == run["run"])
            | ((i > 0) & (F.get(sorted_runs, F.greatest(i - 1, F.lit(0)))["run"] == run["run"])))), lambda run: run["at"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda start, i: F.least(F.coalesce(F.get(at, i + 1) - start, F.lit(size)), F.lit(size)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(runs: Column) -> Column:
        pairs = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            let(let(F.sort_array(pairs), starts), covered))

    return let(grams(words, size), count)


def gram_buckets(words: Column, buckets: int) -> Column:
    """The buckets of a text's words and word pairs, repeats kept."""
    return F.transform(F.concat(F.transform(words, lambda word: F.xxhash64(word)), grams(words, 2)),
                       lambda gram: F.pmod(gram, F.lit(buckets)).cast("int"))


def mean_ratio(buckets: Column, ratios: Column) -> Column:
    """The mean of the ``ratios`` at a text's ``buckets``."""
    return F.when(F.size(buckets) == 0, 0.0).otherwise(
        F.aggregate(buckets, F.lit(0.0), lambda total, i: total + F.get(ratios, i)) / F.size(buckets))


def measured(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """The rule counts of every document and its score."""
    text, known = F.coalesce("text", F.lit("")), F.lit(np.array(ratios))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select("doc_id", text.alias("text"), words_of(F.col("text")).alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        let(gram_buckets(F.col("words"), len(ratios)), lambda found: mean_ratio(found, known)).alias("score"))


def learn(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> tuple[list[float], float | None]:
    """The log ratio of every bucket, ``trusted`` documents against all, and the lowest score to keep.

    All documents count.  The ratios are ``buckets`` numbers, whatever the corpus size.
    Without trusted documents there is no lowest score.
    """
    def shares(counts: np.ndarray) -> np.ndarray:
        # Half a count more in each bucket keeps rare ones near zero.
        return np.log((counts + 0.5) / (counts + 0.5).sum())

    def counted(rows: DataFrame) -> np.ndarray:
        counts = np.zeros((PARTS, buckets))
        for at, bucket, n in rows.select("part", F.explode("found").alias("bucket")).groupBy("part", "bucket").agg(F.count("*")).collect():
            counts[at, bucket] = n
        return counts

    # Copies of a text fall into one part, so none is scored by the counts of another.
    hashed = docs.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int").alias("part"),
                         let(words_of(F.col("text")), lambda words: gram_buckets(words, buckets)).cast("array<smallint>").alias("found"))
    # Ratings grow with the corpus, so both sides are always sorted; bucket numbers take less room there than texts.
    rated = stored(hashed.join(trusted.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "rated")
    everywhere, of_part = shares(counted(hashed).sum(axis=0)), counted(rated)
    total = of_part.sum(axis=0)
    others = docs.sparkSession.createDataFrame(
        [(i, (shares(total - own) - everywhere).tolist()) for i, own in enumerate(of_part)], "part int, ratios array<double>")
    scores = rated.join(F.broadcast(others), "part").select(mean_ratio(F.col("found"), F.col("ratios")).alias("score"))
    lowest = scores.agg(F.percentile_approx("score", TRUSTED_BELOW, 10_000)).first()[0]
    return (shares(total) - everywhere).tolist(), lowest


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the rule counts, ``score``, ``base_failed`` and ``kept``.

    ``trusted`` has the ids of the trusted documents.
    """
    ratios, lowest = learn(docs, trusted)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    alike = F.lit(True) if lowest is None else F.col("score") >= lowest
    return measured(docs, ratios).withColumn("base_failed", failed).withColumn("kept", ~failed & alike)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of the documents that raters found good and not toxic."""
    return labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, score and verdict of every document of the corpus."""
    return judge(documents(spark, folder), trusted_documents(read_table(spark, folder, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
