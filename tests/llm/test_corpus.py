"""Test that annotations join to exactly the matching documents, regardless of Bloom filter saturation."""

import pytest
from pyspark.sql.functions import xxhash64

from bunkhouse.llm.bloom import split_by_bloom_filter
from bunkhouse.llm.corpus import (
    DOC_KEY,
    keyed_texts,
    with_annotations,
    exclude_documents,
)
from tests.llm.corpora import make_corpus
from tests.tables import to_sorted_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).withColumn("hashed", xxhash64("id"))
    candidates, unmatched = (
        set(to_sorted_tuples(part, "id"))
        for part in split_by_bloom_filter(df, df.filter("id < 5000"), "hashed")
    )
    assert (
        min(unmatched) == (5000,)
        and len(candidates) < 5010
        and len(candidates) + len(unmatched) == 20_000
    )


@pytest.mark.parametrize("cell_bits", [1, 22])
def test_false_positives_do_not_affect_results(spark, monkeypatch, cell_bits):
    monkeypatch.setattr("bunkhouse.llm.bloom.CELL_BITS", cell_bits)
    docs = make_corpus(spark, [(doc_id, str(doc_id)) for doc_id in range(200)])
    annotations = keyed_texts(docs.filter("doc_id < 30")).select(*DOC_KEY)
    annotated_docs = with_annotations(
        docs, annotations, lambda annotation: {"found": annotation.isNotNull()}
    )
    assert to_sorted_tuples(annotated_docs, "doc_id", "found") == [
        (doc_id, doc_id < 30) for doc_id in range(200)
    ]
    assert to_sorted_tuples(exclude_documents(docs, annotations), "doc_id") == [
        (doc_id,) for doc_id in range(30, 200)
    ]
