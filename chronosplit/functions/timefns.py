"""Time helpers: milliseconds to seconds, durations, dates and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronosplit.config import SECONDS_PER_YEAR


def ms_to_sec(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") / F.lit(1000.0)


def duration_to_sec(col: Column) -> Column:
    """A day-to-second interval as fractional seconds (through a decimal, which keeps microseconds)."""
    return col.cast("decimal(18,6)").cast("double")


def sec_to_duration(col: Column) -> Column:
    """Seconds (double) to a day-to-second interval rounded to the microsecond."""
    micros = F.round(col * F.lit(1_000_000.0)).cast("long")
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                              (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))


def instant_diff_sec(later: Column, earlier: Column) -> Column:
    """Seconds between two instants, independent of the session time zone."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def iso_date(col: Column) -> Column:
    """A date written exactly as YYYY-MM-DD and valid in the calendar, else null."""
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(col, "yyyy-MM-dd"))


def age_years(instant: Column, birth_date: Column) -> Column:
    """Years between midnight UTC of ``birth_date`` and ``instant`` (365.25-day years)."""
    birth_micros = F.unix_date(birth_date).cast("long") * F.lit(86_400_000_000)
    return (F.unix_micros(instant) - birth_micros).cast("double") / F.lit(1e6) / F.lit(SECONDS_PER_YEAR)

