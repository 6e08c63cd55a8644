"""Wrap raw activity in event envelopes."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.identifiers import name_based_uuid
from tariffloom.operators.joins import salted_join
from tariffloom.operators.messages import to_json_object
from tariffloom.schemas import ACTIVITY_SCHEMA, CUSTOMER_SCHEMA, ENVELOPE_SCHEMA

# UUID namespace for generating missing event ids. Changing it changes every generated id.
ACTIVITY_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:tariffloom:activity")


def with_customer_snapshot(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate activity and add a ``customer`` struct from the dimension, null if unmatched."""
    snapshots = customers.select(
        "customer_id", F.struct(*CUSTOMER_SCHEMA.names).alias("customer")
    )
    return salted_join(
        activity.distinct(), snapshots, "customer_id", spread_by="activity_id"
    )


def build_envelopes(enriched_activity: DataFrame, now: Column) -> DataFrame:
    """Build events from activity that has a customer snapshot, filling in missing ids and times.

    Generated ids are derived deterministically from the activity, so task retries and reruns
    produce the same id and consumers recognise the event as a replay.
    """
    new_id = name_based_uuid(
        ACTIVITY_NAMESPACE, to_json_object(*ACTIVITY_SCHEMA.names, keep_nulls=False)
    )
    return (
        enriched_activity.filter(F.col("customer").isNotNull())
        .withColumn("event_id", F.coalesce("event_id", new_id))
        .withColumn("event_time", F.coalesce("event_time", now))
        .select("activity_id", *ENVELOPE_SCHEMA.names)
    )


def get_unmatched_activity(enriched_activity: DataFrame) -> DataFrame:
    """Return activity with no match in the customer master, unchanged, for quarantine."""
    return enriched_activity.filter(F.col("customer").isNull()).select(
        *ACTIVITY_SCHEMA.names
    )
