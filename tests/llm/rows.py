"""Made-up documents for the corpus operator tests, odd rows included."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()), T.StructField("id", T.StringType()), T.StructField("key", T.IntegerType()),
])

ODD_TEXTS = [None, "", " \n\t ", "one", "Ünïcode  wörter mit　Abstand\n", "a\x00b c", "\U0001f600 " * 40, "x" * 5000, "same same " * 60, "\r\nline\r\n\n\nline\r\n"]


def documents(spark, texts, langs=None):
    """``texts`` as documents 0, 1, ... with extra columns whose names operators may use themselves."""
    rows = [(i, t, (langs or {}).get(i), None if i % 3 else "s", None if t is None else len(t), "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentences(seed: int, n: int, vocabulary: int = 40, low: int = 5, high: int = 60):
    """``n`` texts of random words, some of which repeat passages of earlier ones."""
    r = random.Random(seed)
    words = [f"w{k}" for k in range(vocabulary)]
    texts: list[str] = []
    for _ in range(n):
        own = [r.choice(words) + r.choice(["", "", ".", ","]) for _ in range(r.randint(low, high))]
        if texts and r.random() < 0.6:
            other = r.choice(texts).split()
            a = r.randrange(len(other))
            at = r.randrange(len(own))
            own[at:at] = other[a : a + r.randint(5, 45)]
        texts.append("".join(w + r.choice([" ", " ", " ", "\n", "  "]) for w in own))
    return texts
