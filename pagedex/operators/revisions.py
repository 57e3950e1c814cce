"""Change-feed operators: de-duplication, late arrivals and applying events to articles.

The feed's final state per page depends only on its last event in event
time (``rev_ts``, then ``rev_id``) and on whether any delete came before it.
Both are plain aggregations, so a page holding a third of all events is
combined map-side instead of being sorted in one task, and arrival order
never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("edit", "create", "delete", "restore", "move")

FEED_COLUMNS = ["rev_id", "page_id", "parent_id", "ns", "title", "action", "rev_ts",
                "ingest_ts", "user_id", "user_name", "minor", "comment", "text"]


def distinct_events(feed: DataFrame) -> DataFrame:
    """Feed events with a page id, each repeated delivery counted once.

    Rows that share a ``rev_id`` are copies of one event, so the first row of
    each ``rev_id`` stands for all of them.
    """
    return feed.where(F.col("page_id").isNotNull()).dropDuplicates(["rev_id"])


def page_events(feed: DataFrame) -> DataFrame:
    """Feed events with a page id, repeated deliveries included.

    Enough wherever the last event of a page decides, as a copy changes
    nothing there, and it needs no shuffle by ``rev_id``.
    """
    return feed.where(F.col("page_id").isNotNull())


def dedupe_revisions(feed: DataFrame) -> DataFrame:
    """Applicable events, one per ``rev_id``, with ``copies`` = rows delivered."""
    ok = F.col("page_id").isNotNull() & F.col("action").isin(list(ACTIONS))
    per_rev = feed.where(ok).groupBy("rev_id").agg(
        F.max(F.struct(*[c for c in FEED_COLUMNS if c != "rev_id"])).alias("_e"),
        F.count(F.lit(1)).alias("copies"))
    return per_rev.select("rev_id", *[F.col("_e")[c].alias(c) for c in FEED_COLUMNS if c != "rev_id"], "copies")


def quarantined_events(feed: DataFrame) -> DataFrame:
    """Events that cannot be applied, with the reason."""
    reason = F.when(F.col("page_id").isNull(), "null_page_id").otherwise("unknown_action")
    bad = F.col("page_id").isNull() | ~F.coalesce(F.col("action").isin(list(ACTIONS)), F.lit(False))
    return feed.where(bad).withColumn("reason", reason)


def late_revisions(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Events that arrived after a later event of the same page.

    An event is late when some event of its page with a greater
    ``(rev_ts, rev_id)`` was ingested before it, i.e. when the minimum
    ``ingest_ts`` over the page's later events is earlier than its own.

    That suffix minimum is computed in two levels so that a page holding a
    large share of the feed is never sorted in one task: events are cut into
    ``(page, time bucket)`` groups of ``bucket_seconds``; the minimum of each
    group is an aggregation that combines map-side; a window over each
    page's bucket minima (one row per bucket, bounded by the feed's time
    span) gives the minimum of all later buckets; and a window inside each
    group handles the later events of the same bucket.
    Returns ``rev_id, page_id, rev_ts, ingest_ts, lag_seconds``.
    """
    bucket = F.floor(F.unix_micros("rev_ts") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    e = events.select("rev_id", "page_id", "rev_ts", "ingest_ts", bucket.alias("_b"))
    per_bucket = e.groupBy("page_id", "_b").agg(F.min("ingest_ts").alias("_bmin"))
    later_buckets = (Window.partitionBy("page_id").orderBy(F.desc("_b"))
                     .rowsBetween(Window.unboundedPreceding, -1))
    suffix = per_bucket.select("page_id", "_b", F.min("_bmin").over(later_buckets).alias("_after"))
    later_here = (Window.partitionBy("page_id", "_b").orderBy(F.desc("rev_ts"), F.desc("rev_id"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    within = e.withColumn("_here", F.min("ingest_ts").over(later_here))
    both = within.join(suffix, ["page_id", "_b"])
    min_later = F.least("_here", "_after")
    lag = F.floor((F.unix_micros("ingest_ts") - F.unix_micros("rev_ts")) / 1_000_000).cast("long")
    return (both.where(min_later < F.col("ingest_ts"))
            .select("rev_id", "page_id", "rev_ts", "ingest_ts", lag.alias("lag_seconds")))


def apply_events(base: DataFrame, events: DataFrame, with_deleted_before: bool = True) -> DataFrame:
    """Overlay feed events on base articles; the last event of each page decides.

    ``base``: ``id, title, text, rev_id, rev_ts`` (one row per id).
    ``events``: feed events, repeated or not. An event ranks above the base row
    whatever its time; among events, ``(rev_ts, rev_id)`` orders them. A
    final delete removes the page; otherwise title and text come from the
    last event. Pages whose final text is null are dropped. Returns
    ``id, title, text, rev_id, rev_ts`` and, if asked, ``deleted_before``.
    """
    b = base.select("id", F.lit(0).alias("_src"), "rev_ts", "rev_id",
                    F.lit(False).alias("_del"), "title", "text")
    e = events.select(F.col("page_id").alias("id"), F.lit(1).alias("_src"), "rev_ts", "rev_id",
                      (F.col("action") == "delete").alias("_del"), "title", "text")
    both = b.unionByName(e)
    last = both.groupBy("id").agg(
        F.max(F.struct("_src", "rev_ts", "rev_id", "_del", "title", "text")).alias("_v"),
        F.max(F.col("_del").cast("int")).alias("_any_del"))
    out = last.where(~F.col("_v._del") & F.col("_v.text").isNotNull()).select(
        "id", F.col("_v.title").alias("title"), F.col("_v.text").alias("text"),
        F.col("_v.rev_id").alias("rev_id"), F.col("_v.rev_ts").alias("rev_ts"),
        (F.col("_any_del") == 1).alias("deleted_before"))
    return out if with_deleted_before else out.drop("deleted_before")


def apply_versions(versions: DataFrame) -> DataFrame:
    """Apply page versions of any origin strictly in ``(rev_ts, rev_id)`` order.

    ``versions``: ``id, rev_ts, rev_id, is_delete, title, text``. The last
    version of each id decides; a final delete or null text drops the page.
    """
    last = versions.groupBy("id").agg(
        F.max(F.struct("rev_ts", "rev_id", "is_delete", "title", "text")).alias("_v"))
    return last.where(~F.col("_v.is_delete") & F.col("_v.text").isNotNull()).select(
        "id", F.col("_v.title").alias("title"), F.col("_v.text").alias("text"),
        F.col("_v.rev_id").alias("rev_id"), F.col("_v.rev_ts").alias("rev_ts"))


def user_names(feed: DataFrame) -> DataFrame:
    """Distinct non-null contributor names of the feed."""
    return feed.select(F.col("user_name").alias("name")).where(F.col("name").isNotNull()).distinct()
