"""Every query with a reference SQL statement returns exactly that statement's rows.

The SQL computes each result the plainest way (brute-force hit counting,
window functions, a recursive walk for redirects) in DuckDB over the same
Parquet tables. Both the regular tables and the "odd" ones, which hold
nulls, repeated rows and repeated keys, are checked.
"""

from __future__ import annotations

import pytest

from pagedex.plans import corpus, search, serving
from tests.conftest import assert_same, data_dir


# The 10,000-id cap never binds on these tables, so the cap's logic is
# checked with small caps as well.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("cap", [5, 50])
def test_capped_queries_match_sql_with_small_caps(spark, folder, cap):
    d = data_dir(folder)
    assert_same(corpus.long_posting_lists(spark, d, n=cap), d, corpus.long_posting_lists_sql(cap))
    assert_same(search.lost_hits_from_cap(spark, d, n=cap), d, search.lost_hits_from_cap_sql(cap))
    assert_same(serving.publish_index(spark, d, n=cap), d, serving.published_store_sql(cap))
    assert_same(serving.cap_postings(spark, d, n=cap), d, serving.capped_rows_sql(cap))
    assert_same(search.search_published_index(spark, d, cap=cap), d, search.search_published_index_sql(cap))
    assert corpus.long_posting_lists(spark, d, n=cap).count() > 0
