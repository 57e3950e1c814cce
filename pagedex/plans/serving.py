"""Serving jobs over stored index snapshots: publish, cap, merge, compare and purge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagedex.operators import index as IX
from pagedex.operators import snapshots as SN
from pagedex.plans.corpus import load_articles
from pagedex.plans.feed import current_articles
from pagedex.plans.sql_parts import ARTICLES, doc_terms, pairs
from pagedex.sources import tables


def _snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.index_snapshots(spark, data_dir)


def publish_index(spark: SparkSession, data_dir: str, n: int = IX.SERVING_CAP) -> DataFrame:
    """Store contents after loading every snapshot with each row capped at ``n`` ids."""
    return SN.published_store(_snaps(spark, data_dir), n)


def cap_postings(spark: SparkSession, data_dir: str, n: int = IX.SERVING_CAP) -> DataFrame:
    """Rows of the latest snapshot capped at their ``n`` lowest ids."""
    return SN.cap_rows(SN.nth_latest(_snaps(spark, data_dir)), n)


def merge_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of every stored snapshot: ``term, ids, n_snapshots``."""
    return SN.merge_snapshots(_snaps(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added and removed per term between the two latest snapshots."""
    return SN.snapshot_diff(_snaps(spark, data_dir))


def snapshot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size profile of each stored snapshot."""
    return SN.snapshot_stats(_snaps(spark, data_dir))


def stale_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of the latest snapshot whose page is no longer an article."""
    return SN.stale_postings(SN.nth_latest(_snaps(spark, data_dir)), load_articles(spark, data_dir))


def merged_with_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of a fresh index and of the latest stored snapshot together: distinct ``term, id``."""
    old = IX.pairs_from_index(SN.nth_latest(_snaps(spark, data_dir)))
    return old.unionByName(IX.posting_pairs(load_articles(spark, data_dir))).distinct()


def publish_index_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh index merged with the latest stored snapshot: ``term, ids, n_ids``."""
    merged = IX.inverted_index(merged_with_latest(spark, data_dir))
    return merged.select("term", "ids", F.size("ids").cast("long").alias("n_ids"))


def purge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store term, the ids that are no longer current articles."""
    store = publish_index(spark, data_dir)
    return SN.purge_list(store, current_articles(spark, data_dir))


def sync_store(spark: SparkSession, data_dir: str, n: int = IX.SERVING_CAP) -> DataFrame:
    """Ids to add to and remove from the published store, per term, to match the current articles.

    ``term, add_ids, remove_ids, n_ids``; a term keeps its ``n`` lowest ids.
    """
    stored = _snaps(spark, data_dir).select("term", F.explode(IX.cap_ids("ids", n)).alias("id"))
    target = IX.lowest_ids_per_term(IX.posting_pairs(current_articles(spark, data_dir)), n)
    return SN.store_changes(stored, target)


# Reference SQL (DuckDB) for the queries above, used by the tests.
_LATEST = "latest_snap AS (SELECT * FROM index_snapshots WHERE snapshot_id = (SELECT max(snapshot_id) FROM index_snapshots))"

def published_store_sql(n: int = IX.SERVING_CAP) -> str:
    return f"""WITH capped AS (
  SELECT term, unnest(list_slice(list_sort(ids), 1, {n})) AS id FROM index_snapshots)
SELECT term, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id)::BIGINT AS n_ids FROM capped GROUP BY term"""


def capped_rows_sql(n: int = IX.SERVING_CAP) -> str:
    return f"""WITH {_LATEST}
SELECT shard, term, list_slice(list_sort(ids), 1, {n}) AS ids, greatest(len(ids) - {n}, 0)::BIGINT AS n_dropped
FROM latest_snap"""


PUBLISHED_STORE_SQL = published_store_sql()

CAPPED_ROWS_SQL = capped_rows_sql()

MERGED_SNAPSHOTS_SQL = """WITH p AS (SELECT term, snapshot_id, unnest(ids) AS id FROM index_snapshots)
SELECT term, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT snapshot_id)::BIGINT AS n_snapshots
FROM p GROUP BY term"""

SNAPSHOT_DIFF_SQL = """WITH ids AS (SELECT DISTINCT snapshot_id FROM index_snapshots),
ranked AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id DESC) AS age FROM ids),
sets AS (
  SELECT s.term, r.age, list(DISTINCT x) AS ids FROM index_snapshots s JOIN ranked r USING (snapshot_id),
       unnest(s.ids) AS u(x)
  WHERE r.age <= 2 GROUP BY s.term, r.age),
pair AS (
  SELECT coalesce(n.term, o.term) AS term, coalesce(n.ids, []) AS new_ids, coalesce(o.ids, []) AS old_ids,
         n.term IS NULL AS gone, o.term IS NULL AS is_new
  FROM (SELECT * FROM sets WHERE age = 1) n FULL JOIN (SELECT * FROM sets WHERE age = 2) o USING (term))
SELECT term, list_sort(list_filter(new_ids, lambda x: NOT list_contains(old_ids, x))) AS added,
       list_sort(list_filter(old_ids, lambda x: NOT list_contains(new_ids, x))) AS removed,
       CASE WHEN is_new THEN 'new' WHEN gone THEN 'gone' ELSE 'changed' END AS status
FROM pair
WHERE (SELECT count(*) FROM ids) >= 2
  AND (len(list_filter(new_ids, lambda x: NOT list_contains(old_ids, x))) > 0
       OR len(list_filter(old_ids, lambda x: NOT list_contains(new_ids, x))) > 0)"""

SNAPSHOT_STATS_SQL = """SELECT snapshot_id, make_timestamptz(snapshot_id * 1000000) AS built_at,
       count(DISTINCT shard)::BIGINT AS n_shards, count(DISTINCT term)::BIGINT AS n_terms,
       count(*)::BIGINT AS n_rows, sum(len(ids))::BIGINT AS n_postings, max(len(ids))::BIGINT AS max_ids,
       min_by(term, (-len(ids), term)) AS top_term,
       count(*) FILTER (WHERE len(ids) > 10000)::BIGINT AS n_over_cap
FROM index_snapshots GROUP BY snapshot_id"""

STALE_POSTINGS_SQL = f"""WITH {_LATEST},
{ARTICLES}
SELECT DISTINCT term, id FROM (SELECT term, unnest(ids) AS id FROM latest_snap)
WHERE id NOT IN (SELECT id FROM articles)"""

MERGED_WITH_LATEST_SQL = f"""WITH {_LATEST},
{ARTICLES},
{doc_terms()},
{pairs()},
allp AS (SELECT term, unnest(ids) AS id FROM latest_snap UNION SELECT term, id FROM pairs)
SELECT term, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id)::BIGINT AS n_ids FROM allp GROUP BY term"""
