"""Test that results are unchanged when every task that reads the input fails once and is retried."""

import pytest

from tariffloom.llm import queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.test_extra_columns import OPERATORS
from tests.test_resilience import fail_first_attempt, simulate_executor_loss


@pytest.mark.parametrize("name", OPERATORS)
def test_results_unchanged_after_task_failures_and_shuffle_file_loss(
    spark, odd_corpus, name
):
    table, operator = OPERATORS[name]
    input_df = queries.read_table(spark, odd_corpus, table)
    retried_df = operator(fail_first_attempt(input_df))
    simulate_executor_loss(spark)
    assert_same_rows(collect_rows(retried_df), collect_rows(operator(input_df)))
