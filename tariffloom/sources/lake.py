"""The event archive: JSON Lines or Parquet, optionally partitioned by ``year=/month=/day=``.

This library writes ``seq`` and ``archived_at`` into every line. Other tools write raw envelopes
without this metadata, so their arrival time is inferred from the file, never from the producer's
clock: ``archived_at`` is the file modification time, clamped to the partition date. Raw envelopes
are ordered by that date, then by event time, event ID and the remaining fields.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.functions.instants import (
    DAY,
    as_instant,
    date_partition_columns,
    to_micros,
    parse_timestamp,
)
from tariffloom.functions.json_values import (
    ANY_VALUE,
    prevent_pushdown,
    json_read_schema,
    merge_json_objects,
    strict_cast,
)
from tariffloom.operators.deliveries import filter_events_after, mark_deduplicated
from tariffloom.operators.messages import (
    WIRE_FIELDS,
    HEADER_ONLY_OVERRIDES,
    serialize_envelope,
    to_json_object,
    parse_envelope,
)
from tariffloom.operators.running import row_number, add_window_measures
from tariffloom.schemas import (
    ENVELOPE_SCHEMA,
    HEADER_SCHEMA,
    HISTORY,
    INT,
    LONG,
    POSITION_SCHEMA,
    STRING,
    build_schema,
)
from tariffloom.sources import files
from tariffloom.sources.tables import stream_files, write_snapshot

DAY_PARTITION_SCHEMA = build_schema(year=STRING, month=STRING, day=STRING)

# Sort order for raw envelopes with the same arrival date.
LINE_ORDER = (
    "event_time",
    "event_id",
    "event_type",
    "customer_id",
    "customer",
    "payload",
)

_LINE_SCHEMA = build_schema(value=STRING)
_DAY_PARTITION_PATTERN = r"/year=([^/]+)/month=([^/]+)/day=([^/]+)/"
_PARQUET_MAGIC = b"PAR1"
_ARCHIVE_METADATA_PATTERN = r'"seq":-?\d+,"archived_at":"'

# Marker file at the root of an archive partitioned by event time. Other archives are partitioned
# by write time, so pruning their partitions would drop future-dated events.
_EVENT_DAY_MARKER = "_FILED_BY_EVENT_TIME"

# Marker file at the root of a deduplicated copy of the archive.
_NO_REPLAYS_MARKER = "_NO_REPLAYS"


@dataclass(frozen=True)
class Archive:
    """An archive's location and read options; see :func:`read_history`."""

    path: str
    file_format: str | None = None
    quarantine: str | None = None

    def read(
        self,
        spark: SparkSession,
        after: str | datetime | None = None,
        fields: Sequence[str] = HISTORY.names,
    ) -> DataFrame:
        """Read the archive as a batch DataFrame."""
        return read_history(
            spark, self.path, after, fields, self.file_format, self.quarantine
        )

    def stream(
        self,
        spark: SparkSession,
        max_files: int | None,
        fields: Sequence[str] = HISTORY.names,
    ) -> DataFrame:
        """Read the archive as a stream, skipping malformed lines if a quarantine path is set."""
        strict = self.quarantine is None
        return stream_history(
            spark, self.path, max_files, fields, self.file_format, strict
        )


def open_archive(address: str) -> Archive:
    """Open an archive from an address such as ``path`` or ``path?format=json&quarantine=folder``."""
    path, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if unknown_options := options.keys() - {"format", "quarantine"}:
        raise ValueError(f"An archive has no option {', '.join(unknown_options)}.")
    return Archive(path, options.get("format"), options.get("quarantine"))


def read_history(
    spark: SparkSession,
    path: str,
    after: str | datetime | None = None,
    fields: Sequence[str] = HISTORY.names,
    file_format: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read all archived deliveries, or only those with an event time strictly ``after`` a cutoff.

    With a cutoff, earlier partitions are pruned if the archive is partitioned by event time. Spark
    cannot prune columns in JSON text, so list the required ``fields``, such as ``event_type`` or
    ``payload.status``; ``file`` is also available. ``file_format`` is ``json`` or ``parquet`` and
    is inferred from the first file by default. Malformed lines raise an error unless a
    ``quarantine`` path is given to write them to.
    """
    columns = list(dict.fromkeys(field.partition(".")[0] for field in fields))
    partitioned_by_event_time = is_partitioned_by_event_time(spark, path)
    can_prune = after is not None and partitioned_by_event_time
    partition_filter = (
        build_partition_filter(as_instant(after).date()) if can_prune else F.lit(True)
    )
    if _is_parquet_archive(spark, path, file_format):
        archive_df = spark.read.schema(
            build_schema(HISTORY, DAY_PARTITION_SCHEMA) if can_prune else HISTORY
        ).parquet(path)
        metadata_columns = (
            {"file": F.col("_metadata.file_path")} if "file" in fields else {}
        )
        history = archive_df.withColumns(metadata_columns).filter(partition_filter)
    elif (
        partitioned_by_event_time
        and quarantine is None
        and set(columns) <= set(ENVELOPE_SCHEMA.names)
    ):
        required_fields = [*fields, *(["event_time"] if can_prune else [])]
        history = _parse_selected_fields(
            read_archive_lines(spark, path).filter(partition_filter), required_fields
        )
    else:
        lines = read_archive_lines(spark, path).filter(partition_filter)
        history = parse_deliveries(lines, partitioned_by_event_time, fields, quarantine)
    if _has_marker(spark, path, _NO_REPLAYS_MARKER):
        history = mark_deduplicated(history)
    return (history if after is None else filter_events_after(history, after)).select(
        *columns
    )


def stream_history(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    fields: Sequence[str] = HISTORY.names,
    file_format: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read the archive as a stream. Specify ``file_format`` if the archive is still empty.

    A stream cannot assign sequence numbers to raw envelopes, so their ``seq`` is the partition date
    in epoch days. ``seen_at`` reflects read order: it is ``archived_at``, falling back to the file
    modification time. Malformed lines fail the stream in ``strict`` mode and are skipped otherwise.
    """
    if _is_parquet_archive(spark, path, file_format):
        archive_df = stream_files(spark, path, HISTORY, max_files_per_trigger)
        return archive_df.withColumn("seen_at", F.col("archived_at"))
    lines = _add_file_metadata(
        stream_files(spark, path, _LINE_SCHEMA, max_files_per_trigger, "text")
    )
    decoded_df = decode_lines(lines, **_prune_nested_schemas(fields))
    valid_df = (
        _require_readable(decoded_df) if strict else decoded_df.filter("readable")
    )
    timestamped_df = _add_arrival_times(
        valid_df, is_partitioned_by_event_time(spark, path)
    )
    seq = F.coalesce("seq", F.unix_date("arrival_date"), F.lit(0))
    return timestamped_df.withColumn("seq", seq).select(*HISTORY.names, "seen_at")


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List the archive's files without opening them. Paths match the archive's ``file`` column."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(F.col("_metadata.file_path").alias("file"))


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON archive's unparsed lines with their ``file`` and any date partition values."""
    partition_match = re.search(
        _DAY_PARTITION_PATTERN, next(files.iter_data_files(spark, path), "")
    )
    reader = spark.read.schema(
        build_schema(_LINE_SCHEMA, DAY_PARTITION_SCHEMA)
        if partition_match
        else _LINE_SCHEMA
    )
    lines = _add_file_metadata(reader.text(path))
    missing_columns = [
        name for name in DAY_PARTITION_SCHEMA.names if name not in lines.columns
    ]
    return (
        lines.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast(STRING)))
        if missing_columns
        else lines
    )


def read_archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the topic position, header and date partition of each message in a JSON archive."""
    headers_df = _require_readable(
        decode_lines(read_archive_lines(spark, path), **HEADER_ONLY_OVERRIDES)
    )
    return headers_df.select(
        *POSITION_SCHEMA.names, *HEADER_SCHEMA.names, *DAY_PARTITION_SCHEMA.names
    )


def decode_lines(lines: DataFrame, **bodies: StructType) -> DataFrame:
    """Parse archive lines into fields and a ``readable`` flag, using the same rules as messages.

    ``bodies`` can override the ``customer`` and ``payload`` schemas to parse only required fields.
    """
    metadata_types = {
        "seq": LONG,
        "archived_at": STRING,
        "msg_partition": LONG,
        "msg_offset": LONG,
    }
    return parse_envelope(lines, "value", **metadata_types, **bodies).withColumns(
        {
            "archived_at": parse_timestamp(F.col("archived_at")),
            "msg_partition": F.col("msg_partition").try_cast(INT),
        }
    )


def parse_deliveries(
    lines: DataFrame,
    partitioned_by_event_time: bool,
    fields: Sequence[str] = HISTORY.names,
    quarantine: str | None = None,
    renumber: bool = True,
) -> DataFrame:
    """Parse archive lines into deliveries, renumbering all if ``seq`` is requested and any lack it.

    That check costs an extra scan. With ``renumber=False`` it is left to the caller, and the result
    keeps the ``arrival_date`` column that :func:`reassign_sequence_numbers` requires.
    """
    decoded_df = decode_lines(lines, **_prune_nested_schemas(fields))
    if quarantine is None:
        valid_df = _require_readable(decoded_df)
    else:
        write_snapshot(
            decoded_df.filter(~F.col("readable")).select("file", "value"), quarantine
        )
        valid_df = decoded_df.filter("readable")
    history = _add_arrival_times(valid_df, partitioned_by_event_time).select(
        *HISTORY.names, "file", "arrival_date"
    )
    if not renumber:
        return history
    if "seq" in fields and not lines.filter(lacks_archive_metadata()).isEmpty():
        history = reassign_sequence_numbers(history)
    return history.select(*HISTORY.names, "file")


def lacks_archive_metadata() -> Column:
    """Return a predicate matching lines without this library's ``seq`` and ``archived_at``."""
    return ~F.col("value").rlike(_ARCHIVE_METADATA_PATTERN)


def reassign_sequence_numbers(history: DataFrame) -> DataFrame:
    """Assign a new ``seq``, starting at 1, to every delivery in an archive with raw envelopes."""
    sort_columns = ["stored_seq", "arrival_date", *LINE_ORDER, "archived_at", "line"]
    df = history.withColumnRenamed("seq", "stored_seq")
    df = df.withColumn("line", F.monotonically_increasing_id())
    return add_window_measures(df, [], sort_columns, seq=row_number())


def write_json_archive(
    history: DataFrame,
    path: str,
    filed_by: str = "event_time",
    compression: str | None = None,
) -> None:
    """Write typed deliveries to a new JSON archive, partitioned by the UTC date of ``filed_by``.

    Every line repeats its keys, so ``compression="gzip"`` saves most of the space, and readers
    detect it automatically. Gzip is not splittable, but large partitions span multiple files.
    """
    partition_columns = DAY_PARTITION_SCHEMA.names
    partitioned_df = history.withColumns(date_partition_columns(filed_by)).hint(
        "rebalance", *partition_columns
    )
    lines = partitioned_df.select(
        serialize_envelope("seq", "archived_at").alias("value"), *partition_columns
    )
    lines.write.partitionBy(*partition_columns).text(path, compression=compression)
    if filed_by == "event_time":
        mark_partitioned_by_event_time(history.sparkSession, path)


def build_archive_line() -> Column:
    """Build an archive line from a valid message's JSON, position, ``seq`` and the current time.

    The JSON is not re-serialized, which preserves unknown keys and number formatting. Raw line
    breaks are safe to replace because strict JSON allows them only as whitespace. The metadata keys
    are appended last, so they override any producer-supplied keys of the same name.
    """
    text = F.trim(F.regexp_replace("msg_value", r"[\t\n\r]", " "))
    archived_at = F.current_timestamp().alias("archived_at")
    return merge_json_objects(
        text, to_json_object(*POSITION_SCHEMA.names, "seq", archived_at)
    )


def mark_partitioned_by_event_time(spark: SparkSession, path: str) -> None:
    """Mark the archive as partitioned by event time, so reads with a cutoff can prune partitions."""
    _write_marker(spark, path, _EVENT_DAY_MARKER)


def mark_without_replays(spark: SparkSession, path: str) -> None:
    """Mark the archive as deduplicated, so readers treat each row as an event's first delivery."""
    _write_marker(spark, path, _NO_REPLAYS_MARKER)


def is_partitioned_by_event_time(spark: SparkSession, path: str) -> bool:
    """Return whether the archive is marked as partitioned by event time."""
    return _has_marker(spark, path, _EVENT_DAY_MARKER)


def get_partition_date() -> Column:
    """Return a row's partition date. Filtering on it enables partition pruning."""
    return F.make_date(*(F.col(name).cast(INT) for name in DAY_PARTITION_SCHEMA.names))


def build_partition_filter(first_day: date) -> Column:
    """Build a filter that prunes partitions before ``first_day``."""
    return get_partition_date() >= F.lit(first_day)


def parse_partition_date(file: Column | str) -> Column:
    """Extract the partition date from a file path, or return null if there is none."""
    partition_path = F.regexp_substr(file, F.lit(_DAY_PARTITION_PATTERN))
    return F.regexp_replace(
        partition_path, _DAY_PARTITION_PATTERN, "$1-$2-$3"
    ).try_cast("date")


def _add_file_metadata(text: DataFrame) -> DataFrame:
    metadata_columns = {
        "file": "_metadata.file_path",
        "written_at": "_metadata.file_modification_time",
    }
    return text.withColumns(
        {name: F.col(source) for name, source in metadata_columns.items()}
    ).filter("value != ''")


def _add_arrival_times(
    decoded_df: DataFrame, partitioned_by_event_time: bool
) -> DataFrame:
    arrival_date = (
        F.lit(None).cast("date")
        if partitioned_by_event_time
        else parse_partition_date("file")
    )
    day_start_micros = F.unix_date("arrival_date").cast(LONG) * to_micros(DAY)
    clamped_micros = F.least(
        F.greatest(F.unix_micros("written_at"), day_start_micros),
        day_start_micros + to_micros(DAY) - 1,
    )
    dated_df = decoded_df.withColumn(
        "arrival_date", F.when(F.col("archived_at").isNull(), arrival_date)
    )
    return dated_df.withColumns(
        {
            "archived_at": F.coalesce(
                "archived_at", F.timestamp_micros(clamped_micros)
            ),
            "seen_at": F.coalesce("archived_at", "written_at"),
        }
    )


def _require_readable(decoded_df: DataFrame) -> DataFrame:
    parse_error = F.raise_error(
        F.format_string("Unreadable line in %s: %s", "file", "value")
    )
    return decoded_df.filter(F.when(F.col("readable"), True).otherwise(parse_error))


def _parse_selected_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse only ``fields`` from lines that this library already validated on write.

    Other fields are skipped rather than decoded, but each line must still be well-formed JSON.
    """
    field_types = WIRE_FIELDS | _prune_nested_schemas(fields)
    column_names = list(dict.fromkeys(field.partition(".")[0] for field in fields))
    schema = build_schema(
        _corrupt_record=STRING, **dict.fromkeys(column_names, ANY_VALUE)
    )
    parsed_df = lines.withColumn("line", prevent_pushdown(F.from_json("value", schema)))
    line = F.col("line")
    projected_struct = F.struct(
        *(
            line[name].try_cast(json_read_schema(field_types[name])).alias(name)
            for name in column_names
        )
    )
    typed_columns = {
        name: strict_cast(line[name], field_types[name]) for name in column_names
    }
    if "event_time" in typed_columns:
        typed_columns["event_time"] = parse_timestamp(typed_columns["event_time"])
    valid_df = _require_readable(
        parsed_df.withColumn("readable", line["_corrupt_record"].isNull())
    )
    return valid_df.withColumn("line", prevent_pushdown(projected_struct)).withColumns(
        typed_columns
    )


def _prune_nested_schemas(fields: Sequence[str]) -> dict[str, StructType]:
    """Return the ``customer`` and ``payload`` schemas pruned to the requested ``fields``."""
    return {
        parent: StructType(
            [
                field
                for field in ENVELOPE_SCHEMA[parent].dataType
                if {parent, f"{parent}.{field.name}"} & set(fields)
            ]
        )
        for parent in HEADER_ONLY_OVERRIDES
    }


def _write_marker(spark: SparkSession, path: str, marker: str) -> None:
    if not _has_marker(spark, path, marker):
        files.create_file(spark, f"{path}/{marker}")


def _has_marker(spark: SparkSession, path: str, marker: str) -> bool:
    return not files.is_file(spark, path) and files.exists(spark, f"{path}/{marker}")


def _is_parquet_archive(
    spark: SparkSession, path: str, file_format: str | None
) -> bool:
    if file_format not in (None, "json", "parquet"):
        raise ValueError(f"An archive holds json or parquet, not {file_format!r}.")
    if file_format:
        return file_format == "parquet"
    first_file = next(files.iter_data_files(spark, path), None)
    return (
        bool(first_file)
        and files.read_bytes(spark, first_file, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    )
