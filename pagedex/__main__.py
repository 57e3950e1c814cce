"""Command line: run a stored job, or write any query's result as a table.

    python -m pagedex build-index --data /tables --out /warehouse
    python -m pagedex index-dump --data /dumps/pages.xml --out /warehouse
    python -m pagedex load-index --data /warehouse/1700000000_wiki_index --out redis-host
    python -m pagedex sync-store --data /tables --out /warehouse --host redis-host
    python -m pagedex query search --data /tables --out /warehouse
    python -m pagedex query stream_refresh_index --data /tables --out /warehouse
"""

from __future__ import annotations

import argparse
import inspect

from pagedex.plans import corpus, discovery, estimates, feed, jobs, keywords, search, serving
from pagedex.session import get_session
from pagedex.sources import storage
from pagedex.sources.kv_store import redis_factory
from pagedex.streaming import jobs as streams

JOBS = {
    "build-index": jobs.build_index_snapshot,
    "index-dump": jobs.index_dump_files,
    "posting-pairs": jobs.posting_pairs_table,
    "keywords": jobs.keyword_tables,
    "refreshed-keywords": jobs.refreshed_keyword_tables,
    "merge-snapshots": jobs.merged_snapshot,
    "publish-to-table": jobs.publish_to_table_snapshot,
    "refresh-index": jobs.refresh_index_snapshot,
    "merge-adds": jobs.merge_adds_into_articles,
    "apply-feed": jobs.apply_feed_to_articles,
    "refresh-articles": jobs.refresh_articles_table,
    "index-from-adds": jobs.index_from_adds_snapshot,
    "ingest-dump": jobs.ingest_dump_tables,
    "clean-pages": jobs.clean_pages_tables,
    "dedupe-feed": jobs.dedupe_feed_tables,
    "rejected-queries": jobs.rejected_queries_table,
    "stale-postings": jobs.stale_postings_table,
}

QUERY_MODULES = (corpus, keywords, search, discovery, serving, feed, estimates, streams)


def query_function(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="pagedex")
    p.add_argument("job", help="a job name, or 'query'")
    p.add_argument("name", nargs="?", help="query name when job is 'query'")
    p.add_argument("--data", required=True, help="folder of the input tables, dump files or stored index")
    p.add_argument("--out", required=True, help="output root (a shared folder), or the store's host for load-index")
    p.add_argument("--epoch", type=int, default=None, help="snapshot time, epoch seconds")
    p.add_argument("--host", default=None, help="the store's host for sync-store")
    p.add_argument("--master", default=None)
    a = p.parse_args(argv)
    spark = get_session(master=a.master)
    if a.job == "load-index":
        jobs.load_stored_index(spark, a.data, redis_factory(a.out))
        return
    if a.job == "sync-store":
        if a.host is None:
            raise SystemExit("sync-store needs --host")
        print(jobs.sync_store(spark, a.data, a.out, redis_factory(a.host), a.epoch))
        return
    if a.job == "query":
        df = query_function(a.name)(spark, a.data)
        print(storage.commit_table_version(df, a.out, a.name))
        return
    fn = JOBS.get(a.job)
    if fn is None:
        raise SystemExit(f"unknown job: {a.job}; one of {', '.join(sorted(JOBS))} or 'query'")
    kwargs = {"epoch": a.epoch} if "epoch" in inspect.signature(fn).parameters else {}
    print(fn(spark, a.data, a.out, **kwargs))


if __name__ == "__main__":
    main()
