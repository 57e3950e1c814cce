"""Bounded-memory estimates over the article index, for sizing and display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagedex.operators import index as IX
from pagedex.operators.search import term_df_from_pairs
from pagedex.plans.corpus import load_articles
from pagedex.plans.sql_parts import ARTICLES, doc_terms, pairs

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct index terms (HyperLogLog++) and exact article count.

    One pass over the article terms; each task keeps a fixed-size sketch.
    """
    arts = load_articles(spark, data_dir)
    terms = IX.posting_pairs(arts).select("term")
    est = terms.agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms"))
    n_articles = arts.select(F.count(F.lit(1))).scalar()
    return est.select("n_terms", n_articles.cast("long").alias("n_articles"))


def approx_frequent_terms(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Terms in at least ``min_share`` of articles, with their document frequencies.

    Document frequencies are counted from postings with map-side combining,
    one number per term; no id list is ever built. The counts are exact, so
    the estimate carries no error.
    """
    arts = load_articles(spark, data_dir)
    n = arts.select(F.count(F.lit(1))).scalar()
    df = term_df_from_pairs(IX.posting_pairs(arts))
    return df.where(F.col("df") >= F.lit(min_share) * n).select(
        "term", F.col("df").cast("double").alias("df_est"))


def approx_posting_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of posting-list length: ``q, length`` for 0.5 to 0.999.

    ``percentile_approx`` keeps a bounded summary per task; with ``accuracy``
    10,000 the rank error is at most 1/10,000 of the number of terms.
    """
    df = term_df_from_pairs(IX.posting_pairs(load_articles(spark, data_dir)))
    qs = list(QUANTILES)
    est = df.agg(F.percentile_approx("df", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "length")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length").cast("long").alias("length"))


# Reference SQL (DuckDB) for the frequent-terms query, whose counts are exact.
FREQUENT_TERMS_SQL = f"""WITH {ARTICLES},
{doc_terms()},
{pairs()}
SELECT term, count(*)::DOUBLE AS df_est FROM pairs GROUP BY term
HAVING count(*) >= 0.01 * (SELECT count(*) FROM articles)"""
