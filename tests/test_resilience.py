"""Test that results are unaffected by task retries and executor loss."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tariffloom import queries
from tariffloom.operators.billing import invoice_settlement
from tariffloom.plans.operations import SUMMARIES, catch_up
from tariffloom.queries.data import DataFolder
from tariffloom.session import get_shared_folder
from tariffloom.sources.state import TableSet
from tests.compare import assert_matches_sql


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(inject_failure, df.schema)


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_task_retries_do_not_double_count_events(spark, odd_tables, out):
    state = TableSet(spark, out)
    catch_up(state, fail_first_attempt(DataFolder(spark, odd_tables).history()))
    reference_sql = queries.operations.SUMMARIES_FROM_ARCHIVE_SQL
    assert_matches_sql(state.read(SUMMARIES), reference_sql, odd_tables)


def test_partitioned_invoice_settlement_survives_executor_loss(
    spark, odd_tables, spread_out
):
    settlements = invoice_settlement(DataFolder(spark, odd_tables).history())
    simulate_executor_loss(spark)
    assert_matches_sql(settlements, queries.billing.INVOICE_SETTLEMENT_SQL, odd_tables)


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
