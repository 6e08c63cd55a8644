"""Column expressions for conditional labels and aging buckets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted labels of all conditions that are true."""
    labels = (
        F.when(conditions[label], label).otherwise("") for label in sorted(conditions)
    )
    return F.array_remove(F.array(*labels), "")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def age_band(days: Column) -> Column:
    """Bucket an age in days for backlog reports. Negative ages fall in the first bucket."""
    buckets = {
        "0-7": days <= 7,
        "8-30": days <= 30,
        "31-90": days <= 90,
        "91+": days > 90,
    }
    return first_matching_label(buckets)
