"""Article-level jobs over the pages dump: terms, postings, the index and page checks.

Every function takes the Spark session and the folder holding the tables,
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagedex.functions.text import intro_extract, result_url, title_slug
from pagedex.operators import articles as A
from pagedex.operators import index as IX
from pagedex.operators.redirects import redirect_targets as _redirect_targets
from pagedex.operators.redirects import resolve_redirects as _resolve
from pagedex.plans.sql_parts import (
    ARTICLES, LATEST_VERSIONS, WS, doc_terms, extract, lit, pairs, terms,
)
from pagedex.sources import tables


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current articles of the pages dump: ``id, title, ns, rev_id, rev_ts, text``."""
    return A.articles(tables.wiki_pages(spark, data_dir))


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's ordered index terms: ``id, terms``."""
    return A.article_terms(load_articles(spark, data_dir))


def posting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``term, id`` postings of all articles."""
    return IX.posting_pairs(load_articles(spark, data_dir))


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inverted index of all articles: ``term, ids`` with ids ascending.

    Redirects and every namespace are indexed; articles with no terms add
    nothing. Use :func:`pagedex.plans.jobs.build_index_snapshot` to store it.
    """
    return IX.inverted_index(posting_pairs(spark, data_dir))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, df, cf`` over all articles, redirects included."""
    return IX.term_document_frequency(IX.term_occurrences(load_articles(spark, data_dir)))


def long_posting_lists(spark: SparkSession, data_dir: str, n: int = IX.SERVING_CAP) -> DataFrame:
    """Index terms with more than ``n`` ids: ``term, df, dropped, max_kept_id``."""
    pairs = posting_pairs(spark, data_dir)
    return IX.long_posting_lists_from_pairs(pairs, n)


def drop_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword documents: ``id, n_terms`` of articles that are not redirects or empty."""
    docs = A.keyword_documents(load_articles(spark, data_dir))
    return docs.select("id", F.size("terms").cast("long").alias("n_terms"))


def article_extracts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Plain-text extract of the first ``n`` sentences of each article: ``id, extract``."""
    return load_articles(spark, data_dir).select("id", intro_extract("text", n).alias("extract"))


def result_links(spark: SparkSession, data_dir: str, base_url: str | None = None) -> DataFrame:
    """URL slug and link of every article: ``id, title, title_url, url``."""
    arts = load_articles(spark, data_dir).where(F.col("title").isNotNull())
    url = result_url("title", "id") if base_url is None else result_url("title", "id", base_url)
    return arts.select("id", "title", title_slug("title").alias("title_url"), url.alias("url"))


def latest_page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per page id of the dump, null ids excluded."""
    return A.latest_page_versions(tables.wiki_pages(spark, data_dir))


def page_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the dump by data defect: ``defect, n_rows``."""
    return A.page_quality_report(tables.wiki_pages(spark, data_dir))


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each redirect article with its target title and the target's page id."""
    arts = latest_page_versions(spark, data_dir).where(F.col("text").isNotNull())
    return _redirect_targets(arts)


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirect chains followed to their end: ``id, final_id, hops, status``."""
    return _resolve(redirect_targets(spark, data_dir))


# Reference SQL (DuckDB) for the queries above, used by the tests.

_BASE = f"WITH {ARTICLES},\n{doc_terms()},\n{pairs()}\n"

TOKENIZE_ARTICLES_SQL = _BASE + "SELECT id, terms FROM doc_terms"

POSTING_PAIRS_SQL = _BASE + "SELECT term, id FROM pairs"

INVERTED_INDEX_SQL = _BASE + "SELECT term, list_sort(list(id)) AS ids FROM pairs GROUP BY term"

TERM_DOCUMENT_FREQUENCY_SQL = _BASE + """SELECT term, count(DISTINCT id)::BIGINT AS df, count(*)::BIGINT AS cf
FROM (SELECT id, unnest(terms) AS term FROM doc_terms) GROUP BY term"""

def long_posting_lists_sql(n: int = IX.SERVING_CAP) -> str:
    return _BASE + f"""SELECT term, len(ids)::BIGINT AS df, (len(ids) - {n})::BIGINT AS dropped,
       ids[{n}] AS max_kept_id
FROM (SELECT term, list_sort(list(id)) AS ids FROM pairs GROUP BY term) WHERE len(ids) > {n}"""


LONG_POSTING_LISTS_SQL = long_posting_lists_sql()

KEYWORD_DOCUMENTS_SQL = _BASE + """SELECT id, len(terms)::BIGINT AS n_terms FROM doc_terms
WHERE len(terms) > 0 AND terms[1] <> 'redirect'"""

ARTICLE_EXTRACTS_SQL = f"WITH {ARTICLES}\nSELECT id, {extract('text')} AS extract FROM articles"

RESULT_LINKS_SQL = f"""WITH {ARTICLES}
SELECT id, title, replace(lower(title), ' ', '_') AS title_url,
       'http://en.wikipedia.org/wiki/' || replace(lower(title), ' ', '_') || '?curid=' || id::VARCHAR AS url
FROM articles WHERE title IS NOT NULL"""

LATEST_PAGE_VERSIONS_SQL = f"WITH {LATEST_VERSIONS}\nSELECT * FROM latest"

PAGE_QUALITY_REPORT_SQL = f"""WITH p AS (SELECT *, revision.text._VALUE AS t FROM wiki_pages),
c AS (SELECT id, count(*) OVER (PARTITION BY id) AS k FROM p)
SELECT 'null_id' AS defect, count(*) FILTER (WHERE id IS NULL)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'null_text', count(*) FILTER (WHERE id IS NOT NULL AND t IS NULL) FROM p
UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE t IS NOT NULL AND regexp_full_match(t, {lit(WS + '*')})) FROM p
UNION ALL SELECT 'repeat_id', count(*) FILTER (WHERE id IS NOT NULL AND k > 1) FROM c
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM wiki_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wiki_pages))
UNION ALL SELECT 'redirect', count(*) FILTER (WHERE t IS NOT NULL AND regexp_matches(t, {lit('^' + WS + '*#redirect')}, 'i')) FROM p
UNION ALL SELECT 'no_terms', count(*) FILTER (WHERE t IS NOT NULL AND len({terms('t')}) = 0) FROM p"""

_REDIRECT_RE = lit("(?is)^" + WS + "*#redirect *\\[\\[(.*?)\\]\\]")

_REDIRECT_TARGETS = f"""{LATEST_VERSIONS},
red AS (SELECT id, trim(regexp_extract(regexp_extract(text, {_REDIRECT_RE}, 1), '^([^|#]*)', 1)) AS target
        FROM latest WHERE text IS NOT NULL AND regexp_matches(text, {_REDIRECT_RE})),
titles AS (SELECT title, min(id) AS tid FROM latest WHERE text IS NOT NULL GROUP BY title),
targets AS (
  SELECT r.id, r.target, coalesce(a.tid, b.tid) AS target_id FROM red r
  LEFT JOIN titles a ON a.title = r.target
  LEFT JOIN titles b ON b.title = upper(left(r.target, 1)) || substr(r.target, 2))"""

REDIRECT_TARGETS_SQL = f"WITH {_REDIRECT_TARGETS}\nSELECT id, target, target_id FROM targets"

RESOLVE_REDIRECTS_SQL = f"""WITH RECURSIVE {_REDIRECT_TARGETS},
walk AS (
  SELECT id, id AS pos, 0 AS hops, [id] AS path, NULL::VARCHAR AS status, NULL::BIGINT AS final_id FROM targets
  UNION ALL
  SELECT w.id, e.target_id, CASE WHEN e.target_id IS NULL THEN w.hops ELSE w.hops + 1 END,
         list_append(w.path, e.target_id),
         CASE WHEN e.target_id IS NULL THEN 'missing'
              WHEN list_contains(w.path, e.target_id) THEN 'cycle'
              WHEN r.id IS NULL THEN 'ok' END,
         CASE WHEN e.target_id IS NOT NULL AND NOT list_contains(w.path, e.target_id) AND r.id IS NULL
              THEN e.target_id END
  FROM walk w JOIN targets e ON e.id = w.pos
  LEFT JOIN targets r ON r.id = e.target_id
  WHERE w.status IS NULL)
SELECT id, final_id, hops::INTEGER AS hops, status FROM walk WHERE status IS NOT NULL"""
