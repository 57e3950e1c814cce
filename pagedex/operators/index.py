"""Inverted index operators: postings, the term → ids index, caps and merges.

Two layouts of the same index are used. The row layout (one ``term, id``
row per posting) spreads a very common term over many tasks and is what
joins and set operations work on. The array layout (``term, ids``) is what
the serving store and snapshots hold; building it puts each term's ids in one
row, so the rows are produced from distinct postings with map-side
combining before the shuffle. Snapshots hold the array layout in blocks
(``term, low, high, ids``), so that none of their rows grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagedex.functions.text import document_terms

# Ids kept per term when an index is loaded into the serving store.
SERVING_CAP = 10_000

#: Numbers in the id range of one posting block, at most 1 MB of ids.
BLOCK_IDS = 1 << 17
#: Terms of a lookup that are handed to the scan of a stored index.
PUSHED_TERMS = 1000


def posting_pairs(arts: DataFrame) -> DataFrame:
    """Distinct ``term, id`` postings of articles that are unique by ``id``.

    Because each article is one row, de-duplicating a document's terms inside
    the row already makes the pairs distinct: no shuffle is needed.
    """
    return arts.select(F.explode(F.array_distinct(document_terms("text"))).alias("term"), "id")


def term_occurrences(arts: DataFrame) -> DataFrame:
    """``id, term, tf``: occurrences of each term in each article.

    Articles come hash-partitioned by ``id`` from their de-duplication, so this
    aggregation needs no shuffle of its own.
    """
    return (arts.select("id", F.explode(document_terms("text")).alias("term"))
            .groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf")))


def inverted_index(pairs: DataFrame) -> DataFrame:
    """Array layout from distinct ``term, id`` pairs: ``term, ids`` with ids ascending."""
    return pairs.groupBy("term").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def posting_blocks(pairs: DataFrame, width: int = BLOCK_IDS) -> DataFrame:
    """``term, low, high, ids``: each term's ids in ascending order, in rows of bounded size.

    A row holds the ids of one range of ``width`` numbers, and the lowest and
    highest of them. So no row, and no task, ever holds all ids of a very common
    term. ``pairs`` are distinct ``term, id`` postings.
    """
    rows = pairs.groupBy("term", F.floor(F.col("id") / F.lit(width)).alias("_range")).agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return rows.select("term", F.element_at("ids", 1).alias("low"), F.element_at("ids", -1).alias("high"), "ids")


def lowest_ids_of_blocks(blocks: DataFrame, n: int = SERVING_CAP) -> DataFrame:
    """The ``n`` lowest ids of each term of an index in :func:`posting_blocks`: ``term, ids``, one row per block that has some.

    Only the blocks' sizes are ranked. An index with one row per term works as well.
    """
    first = F.element_at("ids", 1)
    before = F.coalesce(F.sum(F.size("ids")).over(Window.partitionBy("term").orderBy(first).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.lit(n) - before
    return blocks.select("term", "ids", left.alias("_left")).where("_left > 0").select("term", F.slice("ids", F.lit(1), F.col("_left").cast("int")).alias("ids"))


def rows_of_terms(index: DataFrame, asked: DataFrame, pushed: int = PUSHED_TERMS) -> DataFrame:
    """Rows of a stored ``index`` whose ``term`` is among those of ``asked``.

    Up to ``pushed`` terms are handed to the scan. A snapshot's files hold
    neighbouring terms with a Bloom filter each, so those with none of the
    terms aren't read. More terms than that are in most of its files anyway and
    are joined.
    """
    terms = [r["term"] for r in asked.select("term").where("term is not null").distinct().limit(pushed + 1).collect()]
    if len(terms) > pushed:
        return index.join(asked, "term", "left_semi")
    return index.where(F.col("term").isin(terms))


def pairs_from_index(index: DataFrame) -> DataFrame:
    """Row layout from an array-layout index: one ``term, id`` row per posting."""
    return index.select("term", F.explode("ids").alias("id"))


def term_document_frequency(occurrences: DataFrame) -> DataFrame:
    """``term, df, cf`` from ``id, term, tf`` rows: documents and occurrences per term."""
    return occurrences.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf"))


def cap_ids(ids, n: int = SERVING_CAP):
    """The ``n`` numerically lowest ids of an id array, ascending."""
    return F.slice(F.sort_array(ids), 1, n)


def long_posting_lists(index: DataFrame, n: int = SERVING_CAP) -> DataFrame:
    """Terms with more than ``n`` ids: ``df``, ids the cap drops and the last id kept."""
    return (index.where(F.size("ids") > n)
            .select("term", F.size("ids").cast("long").alias("df"),
                    (F.size("ids") - n).cast("long").alias("dropped"),
                    F.element_at("ids", n).alias("max_kept_id")))


def union_indexes(*indexes: DataFrame) -> DataFrame:
    """Merge array-layout indexes: each term's ids become the distinct union, ascending.

    The union goes through distinct postings, so a term's ids are spread over
    tasks until the final grouping, and the merge is idempotent, commutative
    and associative.
    """
    rows = None
    for ix in indexes:
        p = pairs_from_index(ix.select("term", "ids"))
        rows = p if rows is None else rows.unionByName(p)
    return inverted_index(rows.distinct())


def lowest_ids_per_term(pairs: DataFrame, n: int) -> DataFrame:
    """``term, id, pos``: each term's ``n`` numerically lowest ids, ``pos`` from 1.

    Each task keeps at most ``n`` ids of a term before the shuffle where the
    session's ``spark.sql.optimizer.windowGroupLimitThreshold`` is at least ``n``,
    as :func:`pagedex.session.get_session` sets it.
    """
    w = Window.partitionBy("term").orderBy("id")
    ranked = pairs.select("term", "id", F.row_number().over(w).alias("pos"))
    return ranked.where(F.col("pos") <= n)


def long_posting_lists_from_pairs(pairs: DataFrame, n: int = SERVING_CAP) -> DataFrame:
    """:func:`long_posting_lists` computed on postings, without building id arrays.

    Only terms with more than ``n`` ids are ranked, and each task keeps at
    most ``n`` of a term's ids before the shuffle.
    """
    df = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > n)
    long_pairs = pairs.join(df.select("term"), "term", "left_semi")
    nth = lowest_ids_per_term(long_pairs, n).where(F.col("pos") == n).select("term", F.col("id").alias("max_kept_id"))
    return df.join(nth, "term").select(
        "term", F.col("df").cast("long").alias("df"), (F.col("df") - n).cast("long").alias("dropped"), "max_kept_id")
