"""Related articles, link importance, corrections, long redirect chains and the store's daily refresh."""

import numpy as np
import pytest

from pagedex.operators import index, links
from pagedex.plans import feed, jobs, serving
from tests.conftest import data_dir
from tests.test_jobs import file_client_factory, store_contents, whole_lists


def test_importance_solves_its_equations(spark):
    texts = {1: "[[B]] [[b|x]] [[C#part]]", 2: "[[ C ]] [[Nowhere]]", 3: "[[A]]", 4: "[[C]] [[D]] [[broken [[A]]", 5: ""}
    arts = spark.createDataFrame([(i, "ABCDE"[i - 1], t) for i, t in texts.items()], "id long, title string, text string")
    to = {1: [2, 3], 2: [3], 3: [1], 4: [3, 1], 5: []}
    assert sorted(map(tuple, links.article_links(arts).collect())) == sorted((a, b) for a, ends in to.items() for b in ends)
    step = np.full((5, 5), 0.15 / 5)
    for a, ends in to.items():
        for b in range(1, 6):
            step[b - 1, a - 1] += 0.85 * ((b in ends) / len(ends) if ends else 1 / 5)
    want = np.linalg.matrix_power(step, 500)[:, 0]
    got = {r.id: (r.n_links_in, r.importance) for r in links.link_importance(arts).collect()}
    assert [got[k][0] for k in range(1, 6)] == [2, 1, 3, 0, 0]
    assert [got[k][1] for k in range(1, 6)] == pytest.approx(want, rel=0.01)
    assert sum(v for _, v in got.values()) == pytest.approx(1)


def test_importance_of_no_articles(spark):
    assert links.link_importance(spark.createDataFrame([], "id long, title string, text string")).count() == 0


@pytest.mark.parametrize("cap", [3, index.SERVING_CAP])
def test_changes_turn_the_store_into_the_current_index(spark, tmp_path, cap):
    d = data_dir("odd")
    store = {r.term: set(r.ids) for r in serving.publish_index(spark, d, cap).collect()}
    for r in serving.sync_store(spark, d, cap).collect():
        ids = store.pop(r.term, set())
        assert not ids & set(r.add_ids) and set(r.remove_ids) <= ids and (r.add_ids or r.remove_ids)
        ids = (ids | set(r.add_ids)) - set(r.remove_ids)
        assert len(ids) == r.n_ids
        if ids:
            store[r.term] = ids
    current = index.inverted_index(index.posting_pairs(feed.current_articles(spark, d)))
    assert store == {r.term: set(r.ids[:cap]) for r in current.collect()}


def test_store_refresh_job(spark, tmp_path):
    d = data_dir("odd")
    folder = tmp_path / "store"
    folder.mkdir()
    jobs.publish_snapshots(spark, spark.read.parquet(f"{d}/index_snapshots.parquet"), file_client_factory(str(folder)))
    for epoch in (1, 2):
        path = jobs.sync_store(spark, d, str(tmp_path), file_client_factory(str(folder)), epoch)
    # A term may fill several blocks of the snapshot.
    assert store_contents(str(folder)) == {r.term: r.ids for r in whole_lists(spark.read.parquet(path)).collect()}
