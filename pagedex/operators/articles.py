"""Article tables: the current row of each page, and the term list of each article.

Picking the current row of a repeated page id is an aggregation with
``max(struct(...))`` rather than a window: the aggregation combines map-side,
so a page id repeated across a third of the input still reaches the shuffle
as one row per input partition, and the output comes out hash-partitioned by
``id``, which later per-article steps reuse without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagedex.functions.text import document_terms, is_redirect_text


def latest_by_key(df: DataFrame, key: str, order: list[Column], payload: dict[str, Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` values are greatest.

    ``order`` columns are compared in turn (nulls rank lowest), then the
    payload values themselves, so exact repeats collapse to one row and the
    choice never depends on input order. Returns ``key`` and the payload
    columns.
    """
    names = [f"_o{i}" for i in range(len(order))]
    fields = [c.alias(n) for c, n in zip(order, names)] + [c.alias(n) for n, c in payload.items()]
    best = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col("_best")[n].alias(n) for n in payload])


def page_versions(pages: DataFrame) -> DataFrame:
    """Flatten dump pages to ``id, title, ns, rev_id, rev_ts, text, redirect_title``."""
    return pages.select(
        "id", "title", "ns",
        F.col("revision.id").alias("rev_id"),
        F.col("revision.timestamp").alias("rev_ts"),
        F.col("revision.text._VALUE").alias("text"),
        F.col("redirect._title").alias("redirect_title"),
    )


def articles(pages: DataFrame) -> DataFrame:
    """Indexable articles of a pages dump: one row per page id.

    Rows with a null id or a null text are dropped first; of the rows left
    for a repeated id, the latest revision timestamp wins, then the highest
    revision id. Columns: ``id, title, ns, rev_id, rev_ts, text``.
    """
    v = page_versions(pages).where(F.col("id").isNotNull() & F.col("text").isNotNull())
    return latest_by_key(
        v, "id", [F.col("rev_ts"), F.col("rev_id")],
        {"title": F.col("title"), "ns": F.col("ns"), "rev_id": F.col("rev_id"),
         "rev_ts": F.col("rev_ts"), "text": F.col("text")},
    )


def latest_page_versions(pages: DataFrame) -> DataFrame:
    """One current row per page id, keeping null or empty text; null ids excluded.

    The latest revision timestamp wins, then the highest revision id; a row
    without a revision ranks last. ``n_copies`` counts the input rows of the id.
    """
    v = page_versions(pages).where(F.col("id").isNotNull())
    names = ["title", "ns", "rev_id", "rev_ts", "text", "redirect_title"]
    best = v.groupBy("id").agg(
        F.max(F.struct(F.col("rev_ts").alias("_t"), F.col("rev_id").alias("_r"), *names)).alias("_best"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return best.select("id", *[F.col("_best")[n].alias(n) for n in names], "n_copies")


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Dump rows whose page id did not parse, with the reason."""
    return pages.where(F.col("id").isNull()).withColumn("reason", F.lit("null_id"))


def article_terms(arts: DataFrame) -> DataFrame:
    """``id, terms``: each article's ordered index terms (repeats kept)."""
    return arts.select("id", document_terms("text").alias("terms"))


def keyword_documents(arts: DataFrame) -> DataFrame:
    """Articles left for keyword extraction, with their term lists: ``id, terms``.

    A document is an article whose term list is non-empty and whose first
    term is not ``redirect`` (checked after stop words are removed, so a text
    opening with "The redirect" is dropped too).

    The test runs inside a generator over a one-element array rather than in
    a Filter: Catalyst copies a computed column into any filter pushed below
    its projection, which would tokenize each article once per reference.
    ``id`` passes through unchanged, so the rows stay partitioned by id.
    """
    one = F.array(F.struct(document_terms("text").alias("terms")))
    kept = F.filter(one, lambda s: F.coalesce(F.get(s["terms"], 0) != F.lit("redirect"), F.lit(False)))
    return arts.select("id", F.inline(kept))


def page_quality_report(pages: DataFrame) -> DataFrame:
    """Count dump rows by data defect; all seven defects always appear.

    A row may count under several defects. ``exact_repeat`` counts rows that
    are identical to another row, beyond the first copy.
    """
    text = F.col("revision.text._VALUE")
    flagged = pages.select(
        F.col("id"),
        F.col("id").isNull().alias("null_id"),
        (F.col("id").isNotNull() & text.isNull()).alias("null_text"),
        (text.isNotNull() & text.rlike("^[\\t\\n\\x0B\\f\\r ]*$")).alias("blank_text"),
        F.coalesce(is_redirect_text(text), F.lit(False)).alias("redirect"),
        (text.isNotNull() & (F.size(document_terms(text)) == 0)).alias("no_terms"),
    )
    per_id = (flagged.where(F.col("id").isNotNull()).groupBy("id").count()
              .where(F.col("count") > 1).agg(F.sum("count").alias("n")))
    per_row = pages.groupBy(*pages.columns).count().where(F.col("count") > 1).agg(F.sum(F.col("count") - 1).alias("n"))
    simple = flagged.agg(*[F.sum(F.col(c).cast("long")).alias(c)
                           for c in ["null_id", "null_text", "blank_text", "redirect", "no_terms"]])
    rows = simple.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("defect"), F.col(c).alias("n_rows"))
        for c in ["null_id", "null_text", "blank_text", "redirect", "no_terms"]
    ])).alias("r")).select("r.*")
    extra = (per_id.select(F.lit("repeat_id").alias("defect"), F.col("n").alias("n_rows"))
             .unionByName(per_row.select(F.lit("exact_repeat").alias("defect"), F.col("n").alias("n_rows"))))
    return (rows.unionByName(extra)
            .select("defect", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))
