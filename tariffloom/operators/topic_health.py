"""Topic health checks for consumer lag and the per-customer ordering guarantee."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.functions.numbers import total
from tariffloom.operators.joins import prefilter_by_keys
from tariffloom.operators.messages import decode_headers
from tariffloom.session import materialize


def compute_consumer_lag(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the pending message count and the offset to resume from, per partition.

    A message is pending if it is readable and its id is not in the ledger. Messages are aggregated
    to one row per id and partition first, so a heavily replayed id does not skew the join.
    """
    event_stats = materialize(
        decode_headers(messages)
        .groupBy("event_id", "msg_partition", "readable")
        .agg(
            F.count_distinct("msg_offset").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("event_time").alias("event_time"),
        )
    )
    is_pending = F.col("readable") & F.col("processed_at").isNull()
    return (
        event_stats.join(
            prefilter_by_keys(ledger, event_stats, ["event_id"]), "event_id", "left"
        )
        .groupBy("msg_partition")
        .agg(
            F.sum("messages").alias("messages"),
            total(F.when(~F.col("readable"), F.col("messages"))).alias("unreadable"),
            total(F.when(is_pending, F.col("messages"))).alias("pending"),
            F.min(F.when(is_pending, F.col("first_offset"))).alias("resume_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min(F.when(is_pending, F.col("event_time"))).alias("oldest_pending_at"),
        )
    )


def audit_routing(messages: DataFrame) -> DataFrame:
    """Report each partition's load, busiest customer and routing errors that can break ordering.

    Ordering is guaranteed only if every message is keyed by its customer and each customer stays
    in one partition. Only readable messages count. The window has at most one row per partition.
    """
    is_miskeyed = ~F.col("msg_key").eqNullSafe(F.col("customer_id").cast("string"))
    customer_partition_counts = (
        decode_headers(messages)
        .filter("readable")
        .select(
            "customer_id", "msg_partition", "msg_offset", is_miskeyed.alias("miskeyed")
        )
        .distinct()
        .groupBy("customer_id", "msg_partition")
        .agg(F.count("*").alias("messages"), F.count_if("miskeyed").alias("miskeyed"))
        .withColumn(
            "is_split", F.count("*").over(Window.partitionBy("customer_id")) > 1
        )
    )
    busiest_first = F.struct(-F.col("messages"), "customer_id")
    return customer_partition_counts.groupBy("msg_partition").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("customers"),
        F.min_by("customer_id", busiest_first).alias("busiest_customer_id"),
        (F.max("messages") / F.sum("messages")).alias("busiest_share"),
        F.sum("miskeyed").alias("miskeyed_messages"),
        F.count_if("is_split").alias("split_customers"),
    )
