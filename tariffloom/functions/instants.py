"""UTC timestamp and date helpers that are independent of the session time zone."""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time to the minute, with optional seconds, fraction and UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]"
    r"(:[0-5][0-9](\.[0-9]+)?)?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?"
)

# JSON timestamp format: UTC with microsecond precision and an explicit +00:00 offset.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime.fromtimestamp(0, UTC)
_MAX_UTC_OFFSET = timedelta(hours=23, minutes=59)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_instant(value: str | datetime) -> datetime:
    """Convert a job parameter to UTC. Strings need a date and time; naive values are read as UTC."""
    if isinstance(value, str):
        if not re.fullmatch(ISO_TIMESTAMP_PATTERN, value):
            raise ValueError(f"Expected an ISO-8601 date and time, got {value!r}.")
        value = datetime.fromisoformat(value)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def run_timestamp(value: str | datetime | None) -> Column:
    """Return ``value`` or the current time as a literal, so all outputs share one run timestamp."""
    return F.lit(datetime.now(UTC) if value is None else as_instant(value))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp truncated to microseconds; null if invalid.

    Strings without an offset are read as UTC. Spark's cast uses the session time zone and is too
    lenient (it accepts a bare year), so the format is validated and the offset applied manually.
    """
    offset = F.when(
        F.substring(text, -6, 1).isin("+", "-"), F.substring(text, -6, 6)
    ).otherwise("")
    local_text = F.btrim(F.left(text, F.length(text) - F.length(offset)), F.lit("Z"))
    as_utc = F.concat(
        local_text, F.when(F.substring(text, 17, 1) == ":", "Z").otherwise(":00Z")
    )
    hhmm = F.coalesce(F.replace(offset, F.lit(":")).try_cast("long"), F.lit(0))
    offset_micros = ((hhmm / 100).cast("long") * 60 + hhmm % 100) * to_micros(
        timedelta(minutes=1)
    )
    timestamp = F.timestamp_micros(
        F.unix_micros(as_utc.try_cast("timestamp")) - offset_micros
    )
    return F.when(text.rlike(rf"\A{ISO_TIMESTAMP_PATTERN}\z"), timestamp)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with microseconds. Round-trips with :func:`parse_timestamp`.

    The offset is +00:00, except on the day before year 1 and the day after year 9999. Inputs with
    a nonzero offset can fall on those UTC dates, which need an offset to keep a four-digit year.
    """
    min_micros, max_micros = (
        to_micros(bound.replace(tzinfo=UTC) - _EPOCH)
        for bound in (datetime.min, datetime.max)
    )

    def format_with_offset(offset: timedelta, suffix: str) -> Column:
        local_json = F.to_json(
            F.array(shift_timestamp(timestamp, offset)), JSON_TIMESTAMP_OPTIONS
        )
        return F.concat(F.substring(local_json, 3, 26), F.lit(suffix))

    return (
        F.when(
            F.unix_micros(timestamp) < min_micros,
            format_with_offset(_MAX_UTC_OFFSET, "+23:59"),
        )
        .when(
            F.unix_micros(timestamp) > max_micros,
            format_with_offset(-_MAX_UTC_OFFSET, "-23:59"),
        )
        .otherwise(format_with_offset(timedelta(0), "+00:00"))
    )


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the epoch to ``timestamp``, rounded down."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_date(timestamp), "month")


def date_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the archive's zero-padded UTC year, month and day partition columns."""
    date_text = utc_date(timestamp).cast("string")
    return {
        "year": F.left(date_text, F.length(date_text) - 6),
        "month": F.substring(date_text, -5, 2),
        "day": F.substring(date_text, -2, 2),
    }
