import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import Row

from pagedex.llm import filter_audit
from tests.llm.rows import ODD_TEXTS, documents, sentences

TEXTS = [*sentences(3, 60, 300, 20, 120), *ODD_TEXTS, "A B C " * 20, "plain " * 3 + "50% off", "same text", "same text", "same text", "", None, "É é ß " + "word " * 60]


def failed(texts):
    """Letters of the filters that each text fails, one document at a time."""
    seen, found = set(), []
    for text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append("".join(name for name, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }.items() if fails))
        seen.add(text)
    return found


def brute_force(texts, parts, labels):
    rows = {}
    fails = failed(texts)
    for part in set(parts):
        own = [(f, labels.get(i, (0, 0))) for i, (f, p) in enumerate(zip(fails, parts, strict=True)) if p == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                total[name] += len(gone)
                rows[part, "".join(order), step] = [
                    name, len(left), len(gone), sum(name in f for f, _ in own) - len(gone), sum(f == name for f, _ in own),
                    sum(label[0] == 1 for _, label in gone), sum(label[1] == 1 for _, label in gone),
                ]
        for key, row in rows.items():
            if key[0] == part:
                row.append(total[row[0]])
    return {k: tuple(v) for k, v in rows.items()}


def test_every_order_equals_filtering_the_documents_in_that_order(spark):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(TEXTS), 3)}
    table = spark.createDataFrame([Row(doc_id=i, quality=q, toxic=t, text="clash") for i, (q, t) in labels.items()] + [Row(doc_id=10**6, quality=1, toxic=None, text="clash")])
    found = filter_audit.filter_steps(*filter_audit.failure_counts(documents(spark, TEXTS), table)).collect()
    want = brute_force(TEXTS, ["" if i % 3 else "s" for i in range(len(TEXTS))], labels)
    assert len(found) == len(want) == 2 * 120 * 5
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found} == want


def test_empty_tables(spark):
    docs, labels = documents(spark, ["a"]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_steps(*filter_audit.failure_counts(docs.limit(0), labels)).count() == 0
    assert filter_audit.filter_steps(*filter_audit.failure_counts(docs, labels)).count() == 600


@pytest.mark.parametrize("n", range(6))
def test_neighbour_swaps_visit_every_order_once(n):
    order = list(range(n))
    seen = [tuple(order)]
    for level in filter_audit.neighbour_swaps(n):
        order[level : level + 2] = order[level : level + 2][::-1]
        seen.append(tuple(order))
    assert sorted(seen) == sorted(permutations(range(n)))


def test_equal_parts_of_a_diagram_are_shared():
    diagram = filter_audit.FailureDiagram({mask: (1,) for mask in range(8)}, 3)
    assert diagram.root[1] is diagram.root[2]
    assert [(name, removed, kept) for name, removed, kept in diagram.steps()] == [(0, (4,), (4,)), (1, (2,), (2,)), (2, (1,), (1,))]
