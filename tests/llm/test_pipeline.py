"""The corpus pipeline from raw rows to packed sequences, on made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import sentences

ENGLISH = "the quick brown fox jumps over the lazy dog while children watch from behind a wooden fence near the old mill"


def write(spark, folder, rows, items):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    texts = [f"{ENGLISH} {t}" for t in sentences(3, 30, 60)]
    item = " ".join(f"question{k}" for k in range(15))
    texts += [texts[0], texts[1] + " end", None, "", "中文字母" * 40, f"{texts[2][::-1]}\n{ENGLISH} {item} {ENGLISH}"]
    rows = [(i, t, "en" if i < 30 else None, "s") for i, t in enumerate(texts)]
    write(spark, tmp_path, rows, [("i1", item)])
    docs, kept = corpus_pipeline.read(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store(stage(spark, docs, str(tmp_path)))
        kept[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        if name == "benchmark decontamination":
            assert docs.columns == ["doc_id", "text", "lang", "source"]
            assert docs.where(F.col("text").contains("question7")).count() == 0
    assert kept["language identification"].isdisjoint({32, 33, 34})
    assert set(range(32)) <= kept["language identification"]
    assert not {30, 31} & kept["near-duplicate removal"]
    assert set(range(30)) <= kept["packing"]
    ran = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(map(str, ran.select("doc_id", "start", "length").collect())) == sorted(map(str, docs.select("doc_id", "start", "length").collect()))


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
