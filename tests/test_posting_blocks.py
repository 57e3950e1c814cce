"""The stored index in blocks of bounded size, and lookups that skip files without the terms asked for."""

import pytest

from pagedex.operators import index as IX

IDS = {"common": range(0, 1000, 2), "rare": [-5, 7, 300], "one": [42]}


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame([(t, i) for t, ids in IDS.items() for i in ids], "term string, id long").repartition(3)


def test_blocks_are_bounded_and_complete(pairs):
    rows = IX.posting_blocks(pairs, width=100).collect()
    assert sum(r.term == "common" for r in rows) == 10
    for r in rows:
        assert r.ids == sorted(r.ids)
        assert (r.low, r.high) == (r.ids[0], r.ids[-1])
        assert r.high - r.low < 100
    assert sorted((r.term, i) for r in rows for i in r.ids) == sorted((t, i) for t, ids in IDS.items() for i in ids)


@pytest.mark.parametrize("n", [1, 2, 50, 51, 499, 500, 10_000])
def test_lowest_ids_run_across_blocks(pairs, n):
    got = {}
    for r in IX.lowest_ids_of_blocks(IX.posting_blocks(pairs, width=100), n).collect():
        got.setdefault(r.term, []).extend(r.ids)
    assert {t: sorted(ids) for t, ids in got.items()} == {t: sorted(ids)[:n] for t, ids in IDS.items()}


def rows_read(df):
    """Rows that the scan of a collected plan without shuffles hands on."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().apply("numOutputRows").value()
