"""Search jobs: the logged queries answered in batch against the article index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagedex.operators import index as IX
from pagedex.operators import search as S
from pagedex.operators.bitmaps import bitmap_words, document_frequencies, ids_of_words
from pagedex.functions.text import valid_query
from pagedex.operators.snapshots import nth_latest, published_store
from pagedex.plans.corpus import load_articles
from pagedex.plans.sql_parts import (
    ARTICLES, QUERY_PIECES, VALID, doc_terms, extract, overlap, pairs, terms,
)
from pagedex.session import store
from pagedex.sources import tables


class SearchContext:
    """Valid queries, articles and their postings, shared by the search jobs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.log = tables.search_log(spark, data_dir)
        self.valid = S.valid_queries(self.log)
        # Valid rows of the raw log: the distinct query strings do not need
        # the per-id de-duplication first.
        self.valid_rows = self.log.select("query").where(valid_query("query"))
        self.arts = load_articles(spark, data_dir)
        # The term statistics, the pivot join and the intersection all read the
        # index. It is stored once, as bitmaps, so that the corpus is tokenized
        # once however Spark arranges those joins. An article's postings are
        # moved one after another, and those of a term stored so: rows that
        # resemble their neighbours take less room.
        pairs = IX.posting_pairs(self.arts).repartition(F.shiftright("id", 6))
        self.words = store(bitmap_words(pairs).sortWithinPartitions("term", "word"))
        self.term_df = document_frequencies(self.words)

    def keys(self, analyze: bool = False) -> DataFrame:
        return S.query_keys(self.valid_rows, analyze=analyze)

    def ranked(self, **kw) -> DataFrame:
        keys = self.keys(kw.get("analyze", False))
        return S.ranked_search(self.valid, self.words, self.term_df, self.arts, keys=keys, **kw)


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, term, n_terms`` for every valid logged query."""
    return S.query_terms(S.valid_queries(tables.search_log(spark, data_dir)))


def and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, id`` of every page matching all terms of each valid query."""
    c = SearchContext(spark, data_dir)
    return ids_of_words(S.per_query_id(c.valid, S.hit_words(c.keys(), c.words, c.term_df)), "query_id")


def first_hits(spark: SparkSession, data_dir: str, n: int = S.DEFAULT_LIMIT) -> DataFrame:
    """``query_id, rank, id``: the ``n`` lowest hit ids of each valid query."""
    c = SearchContext(spark, data_dir)
    hits = S.lowest_and_hits(c.keys(), c.words, c.term_df, n)
    return S.per_query_id(c.valid, hits).select("query_id", "rank", "id")


def search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid logged query answered with up to 20 ranked, hydrated results."""
    return SearchContext(spark, data_dir).ranked()


def search_analyzed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked search with queries tokenized like documents."""
    return SearchContext(spark, data_dir).ranked(analyze=True)


def search_all_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked search over every hit, without the cut to the 20 lowest ids."""
    return SearchContext(spark, data_dir).ranked(limit=None)


def search_extract_match_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked search whose middle tier compares the extract with the query."""
    return SearchContext(spark, data_dir).ranked(extract_match="query")


def query_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, n_terms, n_hits`` for every valid query, zero hits included."""
    c = SearchContext(spark, data_dir)
    return S.per_query_id(c.valid, S.hit_counts(c.keys(), c.words, c.term_df)).select(
        "query_id", "n_terms", "n_hits")


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid queries without hits and why: ``query_id, query, reason, unknown_terms``."""
    c = SearchContext(spark, data_dir)
    keys = c.keys()
    found = S.hit_counts(keys, c.words, c.term_df).where(F.col("n_hits") > 0)
    return S.zero_hit_queries(c.valid, keys, found, c.term_df)


def lost_hits_from_cap(spark: SparkSession, data_dir: str, n: int = IX.SERVING_CAP) -> DataFrame:
    """Per valid query, the hits a cap of ``n`` ids per term would hide."""
    c = SearchContext(spark, data_dir)
    long_lists = c.words.join(c.term_df.where(F.col("df") > n), "term", "left_semi")
    limits = store(IX.long_posting_lists_from_pairs(ids_of_words(long_lists, "term"), n).select("term", "max_kept_id"))
    lost = S.lost_hits_from_cap(c.keys(), c.words, c.term_df, limits)
    return S.per_query_id(c.valid, lost).select("query_id", "n_full", "n_capped", "first_lost_id")


def query_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each typed piece is used, and how many articles hold it: ``term, n_queries, df``."""
    c = SearchContext(spark, data_dir)
    return S.query_term_stats(c.valid, c.term_df)


def popular_queries(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent query strings of the log."""
    return S.popular_queries(tables.search_log(spark, data_dir), k)


def lookup_query(spark: SparkSession, data_dir: str, q: str) -> DataFrame:
    """Answer one literal query: ``rank, id, title`` of its 20 lowest matching ids.

    A null, empty or all-space ``q`` is rejected with a ``ValueError``.
    """
    if not (q or "").strip(" "):
        raise ValueError("the query has no terms")
    arts = load_articles(spark, data_dir)
    return S.lookup(IX.posting_pairs(arts), arts, q)


def index_term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every term typed in the query log, from the latest stored snapshot: ``term, ids, n_ids``.

    Terms are looked up as typed. Those that the snapshot lacks have an empty
    list. Where the terms asked for are few, the scan skips stored data that
    holds none of them, see :func:`pagedex.operators.index.rows_of_terms`.
    """
    log = tables.search_log(spark, data_dir)
    asked = log.select(F.explode(F.split("query", " ")).alias("term")).where(F.col("term") != "").distinct()
    rows = IX.rows_of_terms(nth_latest(tables.index_snapshots(spark, data_dir)), asked)
    postings = IX.pairs_from_index(rows).distinct()
    ids = F.coalesce("ids", F.array().cast("array<bigint>"))
    return asked.join(IX.inverted_index(postings), "term", "left").select("term", ids.alias("ids"), F.size(ids).cast("long").alias("n_ids"))


def search_published_index(spark: SparkSession, data_dir: str, n: int = S.DEFAULT_LIMIT,
                           cap: int = IX.SERVING_CAP) -> DataFrame:
    """AND search against the capped serving store: ``query_id, rank, id``."""
    valid = S.valid_queries(tables.search_log(spark, data_dir))
    words = store(bitmap_words(IX.pairs_from_index(published_store(tables.index_snapshots(spark, data_dir), cap))))
    hits = S.lowest_and_hits(S.query_keys(valid), words, document_frequencies(words), n)
    return S.per_query_id(valid, hits).select("query_id", "rank", "id")


# Reference SQL (DuckDB) for the queries above, used by the tests. Hits are
# found by brute force: every posting of every query term, counted per page.
_CORPUS = f"{ARTICLES},\n{doc_terms()},\n{pairs()}"

_HITS = f"""{_CORPUS},
{VALID},
{QUERY_PIECES},
hits AS (
  SELECT q.query_id, p.id FROM qt q JOIN pairs p USING (term)
  GROUP BY q.query_id, p.id, q.n_terms HAVING count(*) = q.n_terms)"""

QUERY_TERMS_SQL = f"WITH {VALID},\n{QUERY_PIECES}\nSELECT query_id, term, n_terms::INTEGER AS n_terms FROM qt"

AND_SEARCH_SQL = f"WITH {_HITS}\nSELECT query_id, id FROM hits"

FIRST_HITS_SQL = f"""WITH {_HITS}
SELECT query_id, rank, id FROM (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY id)::BIGINT AS rank, id FROM hits)
WHERE rank <= 20"""


def _ranked_sql(hits_cte: str, limit: int | None = 20, extract_vs: str = "title") -> str:
    cut = f"WHERE r <= {limit}" if limit is not None else ""
    other = "a.title" if extract_vs == "title" else "v.query"
    return f"""WITH {hits_cte},
cut AS (SELECT query_id, id FROM (
  SELECT query_id, id, row_number() OVER (PARTITION BY query_id ORDER BY id) AS r FROM hits) {cut}),
hyd AS (
  SELECT c.query_id, c.id, a.title, {extract('a.text')} AS extract, v.query
  FROM cut c JOIN articles a USING (id) JOIN valid v USING (query_id)),
tiers AS (
  SELECT *, CASE WHEN coalesce({overlap('title', 'query')}, false) THEN 0
                 WHEN coalesce({overlap(other.replace('a.', '').replace('v.', ''), 'extract')}, false) THEN 1
                 ELSE 2 END::INTEGER AS tier FROM hyd)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY tier, id)::BIGINT AS rank, tier, id,
       title, extract, replace(lower(title), ' ', '_') AS title_url,
       'http://en.wikipedia.org/wiki/' || replace(lower(title), ' ', '_') || '?curid=' || id::VARCHAR AS url
FROM tiers"""


RANKED_SEARCH_SQL = _ranked_sql(_HITS)

RANKED_SEARCH_ALL_HITS_SQL = _ranked_sql(_HITS, limit=None)

RANKED_SEARCH_EXTRACT_MATCH_QUERY_SQL = _ranked_sql(_HITS, extract_vs="query")

_ANALYZED_HITS = f"""{_CORPUS},
{VALID},
qt AS (SELECT query_id, unnest(list_distinct({terms('query')})) AS term,
              len(list_distinct({terms('query')})) AS n_terms FROM valid),
hits AS (
  SELECT q.query_id, p.id FROM qt q JOIN pairs p USING (term)
  GROUP BY q.query_id, p.id, q.n_terms HAVING count(*) = q.n_terms)"""

RANKED_SEARCH_ANALYZED_SQL = _ranked_sql(_ANALYZED_HITS)

QUERY_HIT_COUNTS_SQL = f"""WITH {_HITS}
SELECT v.query_id, len(list_distinct(string_split(v.query, ' ')))::INTEGER AS n_terms,
       count(h.id)::BIGINT AS n_hits
FROM valid v LEFT JOIN hits h USING (query_id) GROUP BY v.query_id, v.query"""

ZERO_HIT_QUERIES_SQL = f"""WITH {_HITS},
terms_known AS (SELECT DISTINCT term FROM pairs),
unknown AS (
  SELECT query_id, list_sort(list(DISTINCT term)) AS unknown_terms FROM qt
  WHERE term NOT IN (SELECT term FROM terms_known) GROUP BY query_id)
SELECT v.query_id, v.query,
       CASE WHEN u.unknown_terms IS NULL THEN 'no_common_page' ELSE 'unknown_term' END AS reason,
       coalesce(u.unknown_terms, []::VARCHAR[]) AS unknown_terms
FROM valid v LEFT JOIN unknown u USING (query_id)
WHERE v.query_id NOT IN (SELECT query_id FROM hits)"""

def lost_hits_from_cap_sql(n: int = IX.SERVING_CAP) -> str:
    return f"""WITH {_HITS},
capped AS (SELECT term, id FROM (
  SELECT term, id, row_number() OVER (PARTITION BY term ORDER BY id) AS r FROM pairs) WHERE r <= {n}),
capped_hits AS (
  SELECT q.query_id, p.id FROM qt q JOIN capped p USING (term)
  GROUP BY q.query_id, p.id, q.n_terms HAVING count(*) = q.n_terms),
full_n AS (SELECT query_id, count(*) AS n_full FROM hits GROUP BY query_id),
capped_n AS (SELECT query_id, count(*) AS n_capped FROM capped_hits GROUP BY query_id),
lost AS (SELECT query_id, min(id) AS first_lost_id FROM (
  SELECT query_id, id FROM hits EXCEPT SELECT query_id, id FROM capped_hits) GROUP BY query_id)
SELECT f.query_id, f.n_full::BIGINT AS n_full, coalesce(c.n_capped, 0)::BIGINT AS n_capped, l.first_lost_id
FROM full_n f LEFT JOIN capped_n c USING (query_id) LEFT JOIN lost l USING (query_id)
WHERE f.n_full > coalesce(c.n_capped, 0)"""


LOST_HITS_FROM_CAP_SQL = lost_hits_from_cap_sql()

QUERY_TERM_STATS_SQL = f"""WITH {_CORPUS},
{VALID},
{QUERY_PIECES},
df AS (SELECT term, count(*) AS df FROM pairs GROUP BY term)
SELECT term, count(*)::BIGINT AS n_queries, any_value(df.df)::BIGINT AS df
FROM qt LEFT JOIN df USING (term) GROUP BY term"""

POPULAR_QUERIES_SQL = """WITH per_id AS (SELECT DISTINCT query_id, query, session_id FROM search_log WHERE query IS NOT NULL),
counts AS (SELECT query, count(DISTINCT query_id)::BIGINT AS n_queries, count(DISTINCT session_id)::BIGINT AS n_sessions
           FROM per_id GROUP BY query)
SELECT row_number() OVER (ORDER BY n_queries DESC, query)::BIGINT AS rank, query, n_queries, n_sessions
FROM counts ORDER BY n_queries DESC, query LIMIT 100"""



def lookup_query_sql(q: str) -> str:
    return f"""WITH {_CORPUS},
qt AS (SELECT unnest(list_distinct(string_split('{q}', ' '))) AS term,
              len(list_distinct(string_split('{q}', ' '))) AS n_terms),
hits AS (SELECT p.id FROM qt JOIN pairs p USING (term) GROUP BY p.id, qt.n_terms HAVING count(*) = qt.n_terms)
SELECT row_number() OVER (ORDER BY h.id)::BIGINT AS rank, h.id, a.title
FROM (SELECT id FROM hits ORDER BY id LIMIT 20) h JOIN articles a USING (id)"""


INDEX_TERM_LOOKUP_SQL = """WITH
asked AS (SELECT DISTINCT term FROM (SELECT unnest(string_split(query, ' ')) AS term FROM search_log) WHERE term <> ''),
postings AS (SELECT DISTINCT term, unnest(ids) AS id FROM index_snapshots
             WHERE snapshot_id = (SELECT max(snapshot_id) FROM index_snapshots)),
found AS (SELECT term, list(id ORDER BY id) AS ids FROM postings GROUP BY term)
SELECT term, coalesce(ids, []::BIGINT[]) AS ids, len(coalesce(ids, []::BIGINT[]))::BIGINT AS n_ids
FROM asked LEFT JOIN found USING (term)"""


def search_published_index_sql(cap: int = IX.SERVING_CAP) -> str:
    return f"""WITH {VALID},
{QUERY_PIECES},
store AS (SELECT DISTINCT term, unnest(list_slice(list_sort(ids), 1, {cap})) AS id FROM index_snapshots),
hits AS (
  SELECT q.query_id, s.id FROM qt q JOIN store s USING (term)
  GROUP BY q.query_id, s.id, q.n_terms HAVING count(*) = q.n_terms)
SELECT query_id, rank, id FROM (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY id)::BIGINT AS rank, id FROM hits)
WHERE rank <= 20"""


SEARCH_PUBLISHED_INDEX_SQL = search_published_index_sql()
