"""Tests for routing n-gram counts to shards."""

from __future__ import annotations

import numpy as np

from rollbook.llm import ngram_counts
from rollbook.llm.parcels import unpack_matrices
from tests.llm.odd_rows import create_text_df


def test_ngrams_with_frequent_word_pair_are_routed_once(spark):
    lines = [f"word{i % 50} of the" for i in range(2000)]
    texts_df = create_text_df(spark, lines).repartition(8, "doc_id").select("text")
    layout = ngram_counts.plan_layout(
        ngram_counts.count_words(texts_df), order=3, shard_tokens=1000, ranked_words=100
    )
    routed_df = ngram_counts._route_ngrams_to_shards(
        texts_df, spark.sparkContext.broadcast(layout)
    )
    count_matrix = np.hstack(list(unpack_matrices(routed_df.toArrow())))
    assert count_matrix[-1].sum() == layout.tokens == 4 * len(lines)

    frequent_pair_ngrams = count_matrix[
        :, layout.is_spread(count_matrix[0]) & layout.is_spread(count_matrix[-2])
    ]
    assert sorted(frequent_pair_ngrams[-1]) == [40] * 50 + [2000]


def test_counts_are_numeric_in_spark_and_route_directly_to_many_shards(spark):
    texts_df = create_text_df(spark, [" ".join(f"word{i}" for i in range(4999))])
    layout = ngram_counts.plan_layout(
        ngram_counts.count_words(texts_df), order=3, shard_tokens=4, ranked_words=100
    )
    routed_df = ngram_counts._route_ngrams_to_shards(
        texts_df, spark.sparkContext.broadcast(layout)
    )
    assert layout.shards == 1250
    assert (
        routed_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 1
    )
    counts_df = routed_df.selectExpr("explode(element_at(parcel, -1)) AS times")
    assert tuple(counts_df.selectExpr("count(*)", "sum(times)").first()) == (5000, 5000)
