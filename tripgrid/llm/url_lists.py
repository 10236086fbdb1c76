"""Judge page captures by the domain lists that held when each page was fetched.

A list changes over time: a domain is entered one day and removed another.  The changes
become validity intervals, and a capture is blocked if an interval of its host, or of a
domain above it, covers the day it was fetched.

Many captures share a host, so the lists are looked up once for each host and day.

* A URL without a host, or a null URL or day, is not blocked.
* Of several changes of a domain on one day, entering it wins.
* An entry holds from its day on; a removed one no longer on the day of its removal.
* Repeated captures are judged one by one.  Other columns are kept, but one named
  ``blocked`` or ``blocked_by`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripgrid.llm.tables import let


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port or final dot, or an empty text."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1))


def domains_above(host: Column) -> Column:
    """The host and every domain above it, longest first."""
    return let(F.split(host, r"\."), lambda names: F.transform(
        names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), ".")))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals ``domain, since, until`` from changes ``domain, changed_on, listed``; an open one has no ``until``."""
    daily = (changes.filter(F.col("domain").isNotNull() & F.col("changed_on").isNotNull())
             .groupBy(F.lower("domain").alias("domain"), "changed_on").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy("domain").orderBy("changed_on")
    return (daily.withColumn("until", F.lead("changed_on").over(order)).filter("listed")
            .select("domain", F.col("changed_on").alias("since"), "until"))


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_on: str = "fetched_on") -> DataFrame:
    """``captures`` with ``blocked`` and ``blocked_by``, the longest listed domain."""
    kept = [F.col(f"`{c}`") for c in captures.columns if c.lower() not in ("blocked", "blocked_by")]
    rows = captures.select(F.struct(*kept).alias("row"), host_of(F.col(url)).alias("host"), F.col(fetched_on).alias("day"))
    asked = rows.select("host", "day").filter("host <> '' and day is not null").distinct()
    entries = validity(changes)
    holds = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    found = (asked.select("host", "day", F.explode(domains_above(F.col("host"))).alias("asked_domain"))
             .join(entries, (F.col("asked_domain") == F.col("domain")) & holds)
             .groupBy("host", "day").agg(F.max_by("domain", F.length("domain")).alias("blocked_by")))
    return rows.join(found, ["host", "day"], "left").select("row.*", F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by")
