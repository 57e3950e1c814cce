"""Differential checks against Spark ML's tokenizer, stop-word remover, count vectorizer and IDF."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover

from pagedex.operators import articles as A
from pagedex.plans.corpus import load_articles
from pagedex.plans.keywords import KeywordModel
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_terms_equal_regex_tokenizer_and_stop_words_remover(spark, folder):
    arts = load_articles(spark, data_dir(folder))
    tok = RegexTokenizer(inputCol="text", outputCol="tokens", pattern="\\W")
    rem = StopWordsRemover(inputCol="tokens", outputCol="terms")
    ml = {r["id"]: r["terms"] for r in rem.transform(tok.transform(arts)).select("id", "terms").collect()}
    ours = {r["id"]: r["terms"] for r in A.article_terms(arts).collect()}
    assert ours == ml


def test_vocabulary_and_idf_equal_count_vectorizer_and_idf(spark):
    arts = load_articles(spark, data_dir("sf0.01"))
    docs = A.keyword_documents(arts)
    cv = CountVectorizer(inputCol="terms", outputCol="tf", minDF=2.0, vocabSize=262_144).fit(docs)
    idf = IDF(inputCol="tf", outputCol="w").fit(cv.transform(docs))
    ml = {t: round(w, 9) for t, w in zip(cv.vocabulary, idf.idf.toArray())}
    ours = {r["term"]: round(r["idf"], 9) for r in KeywordModel(arts).vocab.collect()}
    assert ours == ml
