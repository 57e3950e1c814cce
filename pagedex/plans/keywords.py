"""Keyword jobs: the TF-IDF vocabulary, per-document scores and top terms.

Documents are articles whose term list is non-empty and does not start with
``redirect``; ``N`` counts them all, including those without a vocabulary
term, and reaches the idf formula as a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagedex.operators import articles as A
from pagedex.operators import keywords as K
from pagedex.plans.corpus import load_articles
from pagedex.plans.feed import current_feed_articles
from pagedex.plans.sql_parts import ARTICLES, EVENTS, FEED_APPLIED, keyword_ctes


class KeywordModel:
    """Documents, term counts, vocabulary and scores of one corpus."""

    def __init__(self, arts: DataFrame | None, vocab_size: int = K.DEFAULT_VOCAB_SIZE,
                 min_df: int = K.DEFAULT_MIN_DF, counts: DataFrame | None = None) -> None:
        """Model of ``arts`` (``id, text``), or of already stored ``counts``.

        Built from articles, the vocabulary and the scores each tokenize the
        articles (the de-duplication shuffle is shared); a stored job passes
        counts it wrote once instead.
        """
        self.vocab_size = vocab_size
        self.counts = counts if counts is not None else K.document_term_counts(A.keyword_documents(arts))
        self.vocab = K.vocabulary(self.counts, min_df, vocab_size)

    def term_frequencies(self) -> DataFrame:
        return K.term_frequencies(self.counts, self.vocab)

    def scores(self) -> DataFrame:
        return K.tfidf(self.counts, self.vocab)

    def top_terms(self, k: int = K.DEFAULT_TOP_K) -> DataFrame:
        return K.top_terms(self.scores(), k)

    def top_terms_nested(self, k: int = K.DEFAULT_TOP_K) -> DataFrame:
        return K.top_terms_nested(K.document_ids(self.counts), self.scores(), k)


def keyword_model(spark: SparkSession, data_dir: str, **kw) -> KeywordModel:
    return KeywordModel(load_articles(spark, data_dir), **kw)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, term_id, df, cf, idf`` of the keyword vocabulary."""
    return keyword_model(spark, data_dir).vocab


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, term, tf``: raw count of each vocabulary term in each document."""
    return keyword_model(spark, data_dir).term_frequencies()


def tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, term, tf, score`` for every document and vocabulary term, zeros kept."""
    return keyword_model(spark, data_dir).scores().select(
        "id", "term", "tf", "score")


def extract_keywords(spark: SparkSession, data_dir: str, k: int = K.DEFAULT_TOP_K) -> DataFrame:
    """Top ``k`` TF-IDF terms of every document: ``id, rank, term, score``."""
    return keyword_model(spark, data_dir).top_terms(k)


def top_terms_nested(spark: SparkSession, data_dir: str, k: int = K.DEFAULT_TOP_K) -> DataFrame:
    """Each document's top terms as one ordered list, ``[]`` when it has none."""
    return keyword_model(spark, data_dir).top_terms_nested(k)


def extract_keywords_small_vocab(spark: SparkSession, data_dir: str, vocab_size: int = 1000) -> DataFrame:
    """Top terms with the vocabulary limited to the ``vocab_size`` most frequent terms."""
    return keyword_model(spark, data_dir, vocab_size=vocab_size).top_terms()


def keyword_drift(spark: SparkSession, data_dir: str, k: int = K.DEFAULT_TOP_K) -> DataFrame:
    """How the change feed moves each article's top terms: ``id, term, old_rank, new_rank``.

    For articles that are keyword documents both in the dump and after the
    feed, one row per term in either top ``k`` whose rank differs; a term
    that entered or left the top ``k`` has a null rank on that side.
    """
    before, after = keyword_model(spark, data_dir), KeywordModel(current_feed_articles(spark, data_dir))
    old = before.top_terms(k).select("id", "term", F.col("rank").alias("old_rank"))
    new = after.top_terms(k).select("id", "term", F.col("rank").alias("new_rank"))
    both_ids = K.document_ids(before.counts).join(K.document_ids(after.counts), "id")
    return (old.join(new, ["id", "term"], "full").join(both_ids, "id", "left_semi")
            .where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
            .select("id", "term", "old_rank", "new_rank"))


def refresh_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top terms recomputed on the articles after the change feed is applied."""
    return KeywordModel(current_feed_articles(spark, data_dir)).top_terms()


# Reference SQL (DuckDB) for the queries above, used by the tests.
_KW = f"WITH {ARTICLES},\n{keyword_ctes()}\n"

VOCABULARY_SQL = _KW + "SELECT term, term_id, df::BIGINT AS df, cf, idf AS idf FROM vocab"

TERM_FREQUENCIES_SQL = _KW + "SELECT c.id, c.term, c.tf::BIGINT AS tf FROM counts c JOIN vocab USING (term)"

TFIDF_SCORES_SQL = _KW + "SELECT id, term, tf::BIGINT AS tf, score AS score FROM scores"

TOP_TERMS_SQL = _KW + "SELECT id, rank::BIGINT AS rank, term, score AS score FROM ranked WHERE rank <= 100"

TOP_TERMS_NESTED_SQL = _KW + """SELECT d.id, coalesce(t.top_terms, []) AS top_terms FROM docs d LEFT JOIN (
  SELECT id, list(struct_pack(term := term, score := score) ORDER BY rank) AS top_terms
  FROM ranked WHERE rank <= 100 GROUP BY id) t USING (id)"""

TOP_TERMS_SMALL_VOCAB_SQL = (f"WITH {ARTICLES},\n{keyword_ctes(vocab_size=1000)}\n"
                             "SELECT id, rank::BIGINT AS rank, term, score AS score FROM ranked WHERE rank <= 100")

KEYWORD_DRIFT_SQL = (f"WITH {ARTICLES},\n{EVENTS},\n{FEED_APPLIED},\n{keyword_ctes()},\n"
                     f"{keyword_ctes('applied', prefix='new_')}\n"
                     """SELECT coalesce(o.id, n.id) AS id, coalesce(o.term, n.term) AS term,
       o.rank::BIGINT AS old_rank, n.rank::BIGINT AS new_rank
FROM (SELECT * FROM ranked WHERE rank <= 100) o
FULL JOIN (SELECT * FROM new_ranked WHERE rank <= 100) n ON o.id = n.id AND o.term = n.term
WHERE coalesce(o.id, n.id) IN (SELECT id FROM docs) AND coalesce(o.id, n.id) IN (SELECT id FROM new_docs)
  AND o.rank IS DISTINCT FROM n.rank""")

REFRESHED_TOP_TERMS_SQL = (f"WITH {ARTICLES},\n{EVENTS},\n{FEED_APPLIED},\n{keyword_ctes('applied')}\n"
                           "SELECT id, rank::BIGINT AS rank, term, score AS score FROM ranked WHERE rank <= 100")
