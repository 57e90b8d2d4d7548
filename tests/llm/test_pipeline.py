"""Tests for the pipeline that turns documents into training blocks."""

import pyarrow.parquet as pq
import pytest

from classreel.llm import queries
from classreel.sources.workspace import materialize
from tests.llm.corpora import create_documents_df
from tests.support import assert_same_rows, records
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.exact_dedup, queries.source_mix]
)
def test_operator_recovers_from_lost_shuffle_output(
    spark, odd_corpus, large_table_plans, query
):
    expected = query(spark, odd_corpus).toArrow()
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, odd_corpus), expected)
