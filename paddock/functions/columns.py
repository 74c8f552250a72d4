"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RACE_START_PATTERN = "yyyy-MM-dd HH:mm:ss XXX"
ISO_DATE_PATTERN = "yyyy-MM-dd"

# A lap or session time 'm:ss.fff': minutes, two-digit seconds below 60, milliseconds.
LAP_TIME_REGEX = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"
# A pit stop duration: 'ss.fff' (one or two second digits) or 'm:ss.fff'; seconds below 60.
DURATION_REGEX = r"^(?:([0-9]+):([0-5][0-9])|([0-5]?[0-9]))\.([0-9]{3})$"


def full_name(forename: Column, surname: Column) -> Column:
    """'forename surname' exactly as delivered; NULL when either part is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def race_start(date: Column, time: Column) -> Column:
    """Race date and local start time read together as a UTC timestamp.

    NULL when either part is NULL, a placeholder, or not a valid date-time, so a
    race with an unknown start time is still loaded. The explicit zone makes the
    result independent of the session time zone.
    """
    text = F.concat(date, F.lit(" "), time, F.lit(" +00:00"))
    return F.try_to_timestamp(text, F.lit(RACE_START_PATTERN))


def iso_date(text: Column) -> Column:
    """A 'yyyy-MM-dd' date, or NULL for any other text."""
    return F.try_to_date(text, ISO_DATE_PATTERN)


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of an 'm:ss.fff' time, NULL for empty, placeholder or other text."""
    ok = text.rlike(LAP_TIME_REGEX)
    minutes = F.regexp_extract(text, LAP_TIME_REGEX, 1).cast("bigint")
    seconds = F.regexp_extract(text, LAP_TIME_REGEX, 2).cast("bigint")
    millis = F.regexp_extract(text, LAP_TIME_REGEX, 3).cast("bigint")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)


def duration_ms(text: Column) -> Column:
    """Milliseconds of a pit stop duration 'ss.fff' or 'm:ss.fff', else NULL."""
    ok = text.rlike(DURATION_REGEX)
    minutes = F.regexp_extract(text, DURATION_REGEX, 1)
    long_seconds = F.regexp_extract(text, DURATION_REGEX, 2)
    short_seconds = F.regexp_extract(text, DURATION_REGEX, 3)
    millis = F.regexp_extract(text, DURATION_REGEX, 4).cast("bigint")
    mins = F.when(minutes == "", F.lit(0)).otherwise(minutes.cast("bigint"))
    secs = F.when(long_seconds == "", short_seconds).otherwise(long_seconds).cast("bigint")
    return F.when(ok, mins * 60000 + secs * 1000 + millis)


def with_audit(df: DataFrame, data_source: str, file_date: str, loaded_at: Column | None = None) -> DataFrame:
    """Append the lineage columns: data_source, file_date and ingestion_date.

    ``loaded_at`` defaults to ``current_timestamp()``, which Spark evaluates once
    per query, so every row of one load carries the same value.
    """
    return df.withColumns({
        "data_source": F.lit(data_source),
        "file_date": F.lit(file_date),
        "ingestion_date": loaded_at if loaded_at is not None else F.current_timestamp(),
    })


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in its order.

    A missing column is an error, so a job never writes a table whose columns
    are silently swapped or dropped.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing before write: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
