"""Tests that results are unchanged when Spark recomputes them after executor loss."""

from collections import Counter

import pytest

from foldwright.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.warc_round_trip,
        queries.simhash_groups,
        queries.source_mix,
        queries.sequence_packing,
        queries.main_text,
    ],
)
def test_results_are_unchanged_after_losing_shuffle_output_and_cached_blocks(
    spark, tiny, query
):
    result_df = query(spark, tiny)
    expected = Counter(result_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert expected and Counter(result_df.collect()) == expected
