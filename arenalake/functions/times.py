"""Event time helpers. All times are UTC and independent of the session time zone.

Jobs compute with integer microseconds since the Unix epoch and convert only their output columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_micros(text: Column | str) -> Column:
    """Parse an ISO timestamp string to epoch microseconds, or return null if it is invalid.

    The input must be a valid date and time in `yyyy-MM-ddTHH:mm:ss` format, with optional
    fractional seconds of one to six digits.
    """
    text = _to_column(text)
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), F.unix_micros(timestamp))


def micros_to_timestamp_ntz(micros: Column | str) -> Column:
    """Convert epoch microseconds to a `timestamp_ntz` holding the UTC date and time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + _to_column(micros) * F.expr("INTERVAL '0.000001' SECOND")


def floor_to(micros: Column | str, width: int) -> Column:
    """Round a time down to the start of its bucket of `width` microseconds."""
    micros = _to_column(micros)
    return micros - F.pmod(micros, F.lit(width))


def explode_time_buckets(start: Column | str, end: Column | str, width: int) -> Column:
    """Explode a time range into the start times of all buckets of `width` microseconds that it overlaps."""
    return F.explode(
        F.sequence(
            floor_to(start, width), floor_to(end, width), F.lit(width).cast("bigint")
        )
    )


def utc_date(micros: Column | str) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return micros_to_timestamp_ntz(micros).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a `timestamp_ntz` as an ISO string with six fractional digits, omitted if all are zero."""
    timestamp_text = _to_column(timestamp).cast("string")
    date_time = F.translate(F.substring_index(timestamp_text, ".", 1), " ", "T")
    fraction = F.when(
        timestamp_text.contains("."),
        F.rpad(F.substring_index(timestamp_text, ".", -1), 6, "0"),
    )
    return F.when(timestamp_text.isNotNull(), F.concat_ws(".", date_time, fraction))
