"""Judge web captures by dated lists of hosts, as the lists stood when a page was fetched.

Lists change: a host is added, removed, added again. Each dated entry holds from its date until
the next entry for the same list and pattern, so the entries become validity intervals. A capture
is compared with the intervals of its host and of every parent domain that hold its fetch time.
Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#\\]+)"


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL without a final dot; null where there is none."""
    found = F.lower(F.regexp_replace(F.regexp_extract(url, _HOST, 1), r"\.+$", ""))
    return F.when(found != "", found)


def validity(entries: DataFrame) -> DataFrame:
    """entries: list, pattern (a domain), action (add or remove), dated.

    Returns list, pattern, since, until (null: still listed) for the times a pattern is listed.
    Of several entries with one date the removal counts. Entries with a null are ignored.
    """
    known = (entries.select("list", F.lower("pattern").alias("pattern"), "action", "dated").dropna()
             .groupBy("list", "pattern", "dated").agg(F.max("action").alias("action")))
    later = Window.partitionBy("list", "pattern").orderBy("dated")
    return (known.withColumn("until", F.lead("dated").over(later)).where("action = 'add'")
            .select("list", "pattern", F.col("dated").alias("since"), "until"))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """captures: page_id, url, fetched_at.

    Returns page_id, url, host, fetched_at, blocked, list, pattern, since: one row per capture,
    with the longest listed domain that was active (ties: first list by name). A capture without
    a host or fetch time is not blocked.
    """
    seen = captures.select("page_id", "url", host_of(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    # Hosts repeat far more than their lists change: match each host and fetch time once.
    hosts = (seen.where("host is not null and fetched_at is not null")
             .select("host", "fetched_at").distinct()
             .withColumn("pattern", F.explode(parents)))
    # One row per pattern, so that a capture meets a much-changed pattern once.
    listed = validity(entries).groupBy("pattern").agg(
        F.collect_list(F.struct("list", "since", "until")).alias("spans"))
    active = F.array_min(F.filter("spans", lambda s: (s["since"] <= F.col("fetched_at"))
                                  & (s["until"].isNull() | (F.col("fetched_at") < s["until"]))))
    hits = (hosts.join(listed, "pattern").withColumn("hit", active).where("hit is not null")
            .groupBy("host", "fetched_at").agg(
                F.max_by(F.struct("pattern", "hit"), F.length("pattern")).alias("best")))
    return (seen.join(hits, ["host", "fetched_at"], "left").select(
        "page_id", "url", "host", "fetched_at", F.col("best").isNotNull().alias("blocked"),
        F.col("best.hit.list").alias("list"), F.col("best.pattern").alias("pattern"),
        F.col("best.hit.since").alias("since")))
