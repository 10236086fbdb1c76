"""Find credentials in texts, linking the parts that belong together.

Some secrets show by themselves: an assignment to a password, an access key, a long
hexadecimal run.  Others are weak: a bare random-looking string may be a secret key or
just a file name, an account name or a host alone is harmless.  A weak candidate counts
only when a complementary part lies within the same scope, a stretch of text around
it: a bare key needs an access identifier or an endpoint nearby, an account or an
endpoint needs a secret.

Parts are joined by the intervals they cover.  Each scope is two neighbouring cells of
a fixed width, so a part looks up the cells near it and no pair of parts is formed.

* A null text counts as empty and has no spans.
* Positions count code points from 0, the end excluded.
* Repeated rows get equal results.  Other columns are kept by ``redact`` and ignored else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripgrid.llm.tables import documents, let

#: Code points in a cell; parts in the same or neighbouring cells share a scope.
SCOPE = 200
#: The kinds that count by themselves, in the order that breaks ties, and their least length.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}+"
ASSIGNED_LENGTH = 12
#: The kinds that need a complementary part.
BARE_KEY = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}+={0,2}(?![A-Za-z0-9_-])"
ACCOUNT = r"(?i:user(?:name)?|login|account|client_?id|access_?key_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}+"
ENDPOINT = r"[a-z][a-z0-9+]{1,15}://[^\x00-\x20\"'<>]{4,}+"
KINDS = ("assign", "access", "hex", "key", "account", "endpoint")


def matches(text: Column, pattern: str, kind: str) -> Column:
    """The matches of ``pattern``: ``start, rank, kind, stop, found``, leftmost first, none overlapping.

    The texts between the matches give their positions.
    """
    def place(found: Column, between: Column) -> Column:
        spans = F.aggregate(
            F.arrays_zip(found.alias("found"), between.alias("before")),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int,found:string>>").alias("spans")),
            lambda state, part: F.when(part["found"].isNull(), state).otherwise(F.struct(
                (state["at"] + F.length(part["before"]) + F.length(part["found"])).alias("at"),
                F.concat(state["spans"], F.array(F.struct(
                    (state["at"] + F.length(part["before"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                    F.lit(kind).alias("kind"),
                    (state["at"] + F.length(part["before"]) + F.length(part["found"])).alias("stop"),
                    part["found"].alias("found")))).alias("spans"))))
        return spans["spans"]

    none = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int,found:string>>")
    return F.when(text.rlike(pattern), place(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1))).otherwise(none)


def _near(parts: Column) -> Column:
    """The cells within reach of ``parts``."""
    return F.array_distinct(F.flatten(F.transform(parts, lambda part: F.sequence(
        F.floor(part["start"] / SCOPE) - 1, F.floor(part["stop"] / SCOPE) + 1))))


def _linked(parts: Column, cells: Column) -> Column:
    """Those of ``parts`` that lie in one of ``cells``."""
    return let(cells, lambda near: F.filter(parts, lambda part: F.array_contains(near, F.floor(part["start"] / SCOPE))))


def find_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a column ``row``, with ``text``, its certain spans as ``base`` and all spans as ``spans``."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    value = F.regexp_extract
    found = docs.select(row, F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = found.select("row", "text", *(matches(F.col("text"), pattern, kind).alias(kind) for kind, pattern in zip(
        KINDS, (ASSIGN, ACCESS, HEX, BARE_KEY, ACCOUNT, ENDPOINT))))
    found = found.withColumn("assign", F.filter("assign", lambda span: F.length(value(span["found"], ASSIGN, 1)) >= ASSIGNED_LENGTH))
    found = found.withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    # Identifiers and endpoints support a bare key; a secret of any kind supports an account or an endpoint.
    found = found.withColumn("key", _linked(F.col("key"), _near(F.concat("access", "account", "endpoint"))))
    secret = F.when(F.size("account") + F.size("endpoint") > 0, _near(F.concat("assign", "hex", "key"))).otherwise(F.array().cast("array<bigint>"))
    found = found.withColumn("secret", secret)
    weak = F.concat("key", _linked(F.col("account"), F.col("secret")), _linked(F.col("endpoint"), F.col("secret")))
    return found.select("row", "text", "assign", "access", "hex", "base", F.array_sort(F.concat("base", weak)).alias("spans"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")


def redact(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span that was found replaced by ``mask``; null texts stay null."""
    def masked(whole: Column, spans: Column) -> Column:
        done = F.aggregate(
            spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
            lambda state, span: F.struct(
                F.greatest(state["at"], span["stop"]).alias("at"),
                F.when(span["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(
                    F.substring(whole, state["at"] + 1, span["start"] - state["at"]), F.lit(mask)))).alias("parts")))
        return let(done, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(whole, state["at"] + 1, F.length(whole))))

    found = find_spans(docs, text)
    clean = F.when(F.size("spans") == 0, F.col("row")[text]).otherwise(masked(F.col("text"), F.col("spans")))
    found = found.withColumn("clean", clean)
    return found.select(*((F.col("clean") if c == text else F.col("row")[c]).alias(c) for c in docs.columns))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets found in every document of the corpus."""
    found = find_spans(documents(spark, folder).select("doc_id", "text"))
    return found.select(F.col("row")["doc_id"].alias("doc_id"), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
