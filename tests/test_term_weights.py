import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql.functions import split

from basketloom.operators.term_weights import WeightedCorpus, token_occurrences
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows


def test_idf_is_high_for_rare_terms_and_zero_below_min_doc_freq(spark):
    occurrences = make_dataframe(
        spark, [(1, "pair"), (2, "pair"), (2, "single")], "doc_id bigint, term string"
    )
    idf = dict(
        collect_sorted_rows(
            WeightedCorpus.fit(occurrences, 2454).vocabulary.select("term", "idf")
        )
    )
    assert idf == pytest.approx({"pair": 6.707269751560512, "single": 0.0}, rel=1e-15)


def test_tf_idf_weights_match_mllib(spark):
    documents = make_dataframe(
        spark,
        enumerate(["a b a", "", " b c", "a d d", "c  a"]),
        "doc_id bigint, body string",
    )
    tokens = documents.withColumn("tokens", split("body", " "))
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="tf").fit(tokens)
    counts = vectorizer.transform(tokens)
    expected = [
        (row.doc_id, vectorizer.vocabulary[index], float(row.weights[index]))
        for row in IDF(minDocFreq=2, inputCol="tf", outputCol="weights")
        .fit(counts)
        .transform(counts)
        .collect()
        for index in row.tf.indices.tolist()
    ]
    weights = WeightedCorpus.fit(token_occurrences(documents), 5).values()
    assert_same_rows(weights, expected)
