"""Event-time expressions.

All helpers work on epoch milliseconds with integer arithmetic, so results do not
depend on the session time zone and windows line up with the epoch exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Publish and document times: date, 'T', time, then an offset. ``PBT`` accepts Z,
# +HHMM, +HH:MM and +HH (or minus); stored documents use +HHMM or -HHMM only.
# The patterns end at the very end: ``$`` would also match before a last line break.
OFFSET_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}(?::?\d{2})?)(?![\s\S])"
DOCUMENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2}):(\d{2})([+-]\d{4})(?![\s\S])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start_ms(ts_ms, minutes: int) -> Column:
    """Start of the epoch-aligned window of ``minutes`` holding ``ts_ms``."""
    width = F.lit(int(minutes) * MS_PER_MINUTE)
    ts = _col(ts_ms)
    return ts - F.pmod(ts, width)


def window_end_ms(ts_ms, minutes: int) -> Column:
    """Exclusive end of the epoch-aligned window holding ``ts_ms``."""
    return window_start_ms(ts_ms, minutes) + F.lit(int(minutes) * MS_PER_MINUTE)


def utc_date(ts_ms) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(_col(ts_ms) / MS_PER_DAY).cast("int"))


def utc_hour_of_day(ts_ms) -> Column:
    """Hour of day (0-23) in UTC of an epoch-millisecond instant."""
    return F.pmod(F.floor(_col(ts_ms) / MS_PER_HOUR), F.lit(24)).cast("int")


def to_millis(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP column (exact, time-zone free)."""
    return F.unix_millis(_col(ts))


def utc_text(ts_ms) -> Column:
    """Render an epoch-ms instant as ``yyyy-MM-dd'T'HH:mm:ss+0000`` in UTC."""
    ms = _col(ts_ms)
    secs = F.floor(ms / 1000)
    sod = F.pmod(secs, F.lit(86_400))
    return F.format_string(
        "%sT%02d:%02d:%02d+0000",
        utc_date(ms).cast("string"),
        (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))


def _offset_seconds(offset: Column) -> Column:
    """Seconds east of UTC for Z, +HH, +HHMM or +HH:MM (or minus)."""
    digits = F.regexp_replace(offset, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(digits, 2, 2).cast("int")
    minutes = F.coalesce(F.nullif(F.substring(digits, 4, 2), F.lit("")).cast("int"), F.lit(0))
    return F.when(offset == "Z", F.lit(0)).otherwise(sign * (hours * 3600 + minutes * 60))


def parse_offset_time_ms(text, pattern: str = OFFSET_TIME_PATTERN) -> Column:
    """Epoch ms of an ISO-like local time with a UTC offset, null when malformed.

    The offset is applied arithmetically: ``2026-03-02T09:01:00+01:00`` and
    ``2026-03-02T08:01:00Z`` give the same instant. Fractional seconds and missing
    offsets do not match the pattern and give null, as do impossible dates or times.
    """
    t = _col(text)
    day = F.try_to_date(F.regexp_extract(t, pattern, 1), "yyyy-MM-dd")
    hh = F.regexp_extract(t, pattern, 2).cast("int")
    mi = F.regexp_extract(t, pattern, 3).cast("int")
    ss = F.regexp_extract(t, pattern, 4).cast("int")
    offset = F.regexp_extract(t, pattern, 5)
    local_s = F.unix_date(day).cast("long") * 86_400 + hh * 3600 + mi * 60 + ss
    ok = t.rlike(pattern) & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    return F.when(ok, (local_s - _offset_seconds(offset)) * 1000)
