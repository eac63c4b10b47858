"""Athletes and participations: current versions, race instants and ages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.functions.timefns import age_years, iso_date

ATHLETE_FIELDS = ["name", "surname", "birthdate", "gender", "nationality", "club"]


def current_athletes(athletes: DataFrame) -> DataFrame:
    """One row per athlete_id: the latest ``updated_at`` version, and ``versions``.

    Rows equal in (athlete_id, updated_at) are copies, so the first aggregate
    collapses them map-side; the second picks the latest version.
    """
    per_version = athletes.groupBy("athlete_id", "updated_at").agg(
        *[F.first(c).alias(c) for c in ATHLETE_FIELDS])
    return (per_version.groupBy("athlete_id")
            .agg(F.max(F.struct("updated_at", *ATHLETE_FIELDS)).alias("_v"),
                 F.count(F.lit(1)).alias("versions"))
            .select("athlete_id", *[f"_v.{c}" for c in ATHLETE_FIELDS], "_v.updated_at",
                    "versions"))


def current_participations(participations: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per participation: latest ``updated_at``, ties to the smaller status text.

    A single grouped ``min`` over a struct ordered by (newest first, status),
    partially aggregated before the shuffle.  ``rows`` counts the input rows of
    the participation, repeats included.
    """
    extra = extra or []
    order = F.struct((-F.unix_micros("updated_at")).alias("_o"), F.col("status"),
                     F.col("updated_at"), *[F.col(c) for c in extra])
    return (participations.groupBy(*PARTICIPATION)
            .agg(F.min(order).alias("_p"), F.count(F.lit(1)).alias("rows"))
            .select(*PARTICIPATION, "_p.status", "_p.updated_at", *[f"_p.{c}" for c in extra],
                    "rows"))


def race_start_instants(readings: DataFrame) -> DataFrame:
    """Earliest pass instant per race over all readings (races without one are absent)."""
    return (readings.where(F.col("rawTime").isNotNull()).groupBy("race_id")
            .agg(F.min("rawTime").alias("race_instant")))


def ages_at_race(participations: DataFrame, athletes: DataFrame, readings: DataFrame) -> DataFrame:
    """Age in 365.25-day years at the race instant, from a valid YYYY-MM-DD birthdate."""
    parts = participations.select(*PARTICIPATION).dropDuplicates()
    births = current_athletes(athletes).select("athlete_id", iso_date(F.col("birthdate")).alias("_bd"))
    instants = race_start_instants(readings)
    return (parts.join(births, "athlete_id", "left").join(instants, "race_id", "left")
            .select(*PARTICIPATION, age_years(F.col("race_instant"), F.col("_bd")).alias("age_at_race")))
