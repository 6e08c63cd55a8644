"""Data quality checks for event delivery and producer conformance to the envelope schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.events import is_failed_payment
from tariffloom.functions.instants import DAY, HOUR, to_micros, micros_between, utc_date
from tariffloom.functions.json_values import ANY_OBJECT, json_type
from tariffloom.functions.labels import first_matching_label, matching_labels
from tariffloom.functions.numbers import total
from tariffloom.operators.deliveries import deduplicate_deliveries
from tariffloom.operators.joins import prefilter_by_keys, salted_join
from tariffloom.operators.messages import (
    decode_headers,
    get_readable_events,
    parse_envelope,
)
from tariffloom.operators.running import preceding_max, add_window_measures
from tariffloom.schemas import (
    CUSTOMER_SCHEMA,
    ENVELOPE_SCHEMA,
    PAYLOAD_SCHEMA,
    PAYLOAD_FIELDS_BY_TYPE,
    POSITION_SCHEMA,
)
from tariffloom.session import materialize


def compute_replay_impact(history: DataFrame) -> DataFrame:
    """Compare totals per event type before and after deduplicating deliveries."""
    measures = ("failures", "data_gb", "minutes")
    columns = (
        "event_type",
        is_failed_payment().cast("long").alias("failures"),
        "payload.data_gb",
        "payload.minutes",
    )
    scopes = {
        "all": history.select(*columns),
        "first": deduplicate_deliveries(history, *columns),
    }
    all_deliveries, first_deliveries = (
        df.withColumn("scope", F.lit(name)) for name, df in scopes.items()
    )
    scope = F.col("scope")
    delivery_count, event_count = (F.count_if(scope == name) for name in scopes)
    return (
        all_deliveries.unionByName(first_deliveries)
        .groupBy("event_type")
        .agg(
            delivery_count.alias("deliveries"),
            event_count.alias("events"),
            ((delivery_count - event_count) / delivery_count).alias("replay_rate"),
            *(
                total(F.when(scope == name, F.col(measure))).alias(f"{measure}_{name}")
                for measure in measures
                for name in scopes
            ),
        )
    )


def find_event_id_conflicts(history: DataFrame) -> DataFrame:
    """Find event ids delivered with conflicting content, and list the columns that differ.

    A first pass over ids and sequence numbers finds the few duplicates; only those are compared.
    """
    content_columns = [name for name in ENVELOPE_SCHEMA.names if name != "event_id"]
    duplicate_ids = materialize(
        history.groupBy("event_id")
        .agg(F.count("*").alias("deliveries"), F.min("seq").alias("first_seq"))
        .filter(F.col("deliveries") > 1)
    )
    candidates = prefilter_by_keys(history, duplicate_ids, ["event_id"])
    versions = (
        salted_join(candidates, duplicate_ids, "event_id", spread_by="seq", how="inner")
        .groupBy(*duplicate_ids.columns, *content_columns)
        .agg(F.min("seq").alias("seq"))
    )
    conflict_checks = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in content_columns
    }
    return (
        versions.groupBy(*duplicate_ids.columns)
        .agg(
            F.count("*").alias("versions"),
            F.min(F.nullif("seq", "first_seq")).alias("conflict_seq"),
            matching_labels(conflict_checks).alias("differing"),
        )
        .filter(F.col("versions") > 1)
        .select(
            "event_id",
            "deliveries",
            "versions",
            "first_seq",
            "conflict_seq",
            "differing",
        )
    )


def profile_late_arrivals(history: DataFrame) -> DataFrame:
    """Compute arrival delay statistics and out-of-order event counts per arrival date."""
    events = deduplicate_deliveries(
        history, "customer_id", "seq", "event_time", "archived_at"
    )
    delay_micros = micros_between("event_time", "archived_at")
    return (
        add_window_measures(
            events,
            ["customer_id"],
            ["seq"],
            newest_seen=preceding_max(F.col("event_time")),
        )
        .groupBy(utc_date("archived_at").alias("archive_date"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(delay_micros < 0).alias("early"),
            F.count_if(delay_micros > to_micros(HOUR)).alias("over_hour"),
            F.count_if(delay_micros > to_micros(DAY)).alias("over_day"),
            (F.max(delay_micros) / 1_000_000).alias("max_delay_seconds"),
            F.count_if(F.col("event_time") < F.col("newest_seen")).alias(
                "out_of_order"
            ),
        )
    )


def find_undelivered_events(
    messages: DataFrame, history: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find events in the topic that are missing from the archive, the ledger or both."""
    published = materialize(
        get_readable_events(decode_headers(messages))
        .groupBy("event_id")
        .agg(
            F.min("event_time").alias("event_time"),
            F.count_distinct(*POSITION_SCHEMA.names).alias("messages"),
        )
    )
    history, ledger = (
        prefilter_by_keys(df, published, ["event_id"]) for df in (history, ledger)
    )
    archive_counts = history.groupBy("event_id").agg(
        F.count("*").alias("archived_rows")
    )
    ledger_ids = ledger.select("event_id", F.lit(True).alias("in_ledger"))
    not_in_archive = F.col("archived_rows") == 0
    not_in_ledger = ~F.col("in_ledger")
    missing_checks = {
        "both": not_in_archive & not_in_ledger,
        "archive": not_in_archive,
        "ledger": not_in_ledger,
    }
    return (
        published.join(archive_counts, "event_id", "left")
        .join(ledger_ids, "event_id", "left")
        .fillna({"archived_rows": 0, "in_ledger": False})
        .filter(not_in_archive | not_in_ledger)
        .withColumn("missing_from", first_matching_label(missing_checks))
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """List each key and JSON type in ``customer`` and ``payload``, and when it was seen."""
    section_schemas = {"customer": CUSTOMER_SCHEMA, "payload": PAYLOAD_SCHEMA}
    distinct_messages = messages.select(*POSITION_SCHEMA.names, "msg_value").distinct()
    events = parse_envelope(
        distinct_messages, "msg_value", **dict.fromkeys(section_schemas, ANY_OBJECT)
    )
    is_declared = F.greatest(
        *(
            (F.col("section") == name) & F.col("field").isin(schema.names)
            for name, schema in section_schemas.items()
        )
    )
    return (
        events.filter("readable")
        .unpivot(
            ["event_type", "event_time"], list(section_schemas), "section", "object"
        )
        .select(
            "event_type",
            "event_time",
            "section",
            F.explode("object").alias("field", "value"),
        )
        .groupBy(
            "event_type",
            "section",
            "field",
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .withColumn("declared", is_declared)
    )


def compute_payload_completeness(history: DataFrame) -> DataFrame:
    """Count missing or unexpectedly populated values per event type and payload field."""

    def build_field_stats(field: str) -> Column:
        event_types = [
            event_type
            for event_type, fields in PAYLOAD_FIELDS_BY_TYPE.items()
            if field in fields
        ]
        return F.struct(
            F.lit(field).alias("field"),
            F.col("event_type").isin(event_types).alias("expected"),
            F.count("*").alias("events"),
            F.count(f"payload.{field}").alias("filled"),
        )

    non_null_count = F.col("filled")
    violations = F.when(F.col("expected"), F.col("events") - non_null_count).otherwise(
        non_null_count
    )
    return (
        history.groupBy("event_type")
        .agg(F.array(*map(build_field_stats, PAYLOAD_SCHEMA.names)).alias("tallies"))
        .select("event_type", F.inline("tallies"))
        .withColumn("violations", violations)
    )


def compute_daily_metrics(history: DataFrame) -> DataFrame:
    """Compute the metrics of :func:`compute_control_totals` that do not require event ids."""
    return history.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(utc_date("archived_at") != utc_date("event_time")).alias("moved"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        total("payload.minutes").alias("minutes"),
        total(F.length("payload.reason")).alias("reason_chars"),
    )


def compute_control_totals(
    history: DataFrame, daily_metrics: DataFrame | None = None
) -> DataFrame:
    """Compute control totals per event date for reconciling two copies of the archive.

    Distinct ids are counted separately to avoid shuffling all the other metrics with each id.
    Pass ``daily_metrics`` to reuse an existing result of :func:`compute_daily_metrics`.
    """
    day = utc_date("event_time")
    id_counts = history.groupBy(day.alias("id_date")).agg(
        F.count_distinct("event_id").alias("events")
    )
    daily_metrics = (
        compute_daily_metrics(history) if daily_metrics is None else daily_metrics
    )
    event_date, deliveries, *other_columns = daily_metrics.columns
    joined = daily_metrics.join(
        id_counts, F.col("event_date").eqNullSafe(F.col("id_date"))
    )
    return joined.select(event_date, deliveries, "events", *other_columns)
