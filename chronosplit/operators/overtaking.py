"""How many runners each runner overtakes on every course section.

A overtakes B on a section when A enters it after B and leaves it before B.  Ranked by
entry and by exit, these are the pairs whose two ranks disagree.  They are counted in
blocks of neighbouring ranks, so that no pair is formed and no section of a crowded race
goes to one task: pairs in different blocks come from a table of block counts, and each
block counts its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.operators.ranking import bucketed_rank
from chronosplit.operators.readings import current_readings
from chronosplit.session import cut_lineage

SECTION = ["race_id", "event_id", "section"]
LEAST_BLOCK = 4096
"""Fewest ranks in a block; a section of n runners has at most about the root of n blocks a side."""


def section_passes(readings: DataFrame, course_points: DataFrame) -> DataFrame:
    """``entered`` and ``left`` of every participation read at both ends of a course section.

    Sections join neighbouring checkpoints and are numbered along the course.
    """
    along = Window.partitionBy("event_id").orderBy("position")
    course = (course_points.select("event_id", "split", "position").distinct()
              .withColumn("section", F.row_number().over(along)))
    current = current_readings(readings.select(*PARTICIPATION, "split", "reading_id", "ingested_at", "rawTime")
                               .repartition(*PARTICIPATION), ["rawTime"])
    order = Window.partitionBy(*PARTICIPATION).orderBy("section")
    return (current.where("rawTime is not null").join(course, ["event_id", "split"])
            .select(*PARTICIPATION, "section", F.col("split").alias("from_split"), F.lead("split").over(order).alias("to_split"),
                    F.col("rawTime").alias("entered"), F.lead("rawTime").over(order).alias("left"),
                    F.lead("section").over(order).alias("next"))
            .where("next = section + 1").drop("next"))


def earlier_greater(values: np.ndarray) -> np.ndarray:
    """For each of some distinct values, how many greater ones stand before it."""
    size, found = len(values), np.zeros(len(values), np.int64)
    ascending, width = np.argsort(values), 1
    while width < size:
        # Runs of two halves: a value of the right half looks for greater ones in the left half.
        run = ascending // (2 * width)
        at = ascending[np.argsort(run, kind="stable")]
        left = np.cumsum(at // width % 2 == 0)
        end = np.minimum((at // (2 * width) + 1) * 2 * width, size) - 1
        right = at // width % 2 == 1
        found[at[right]] += (left[end] - left)[right]
        width *= 2
    return found


def _count_in_blocks(rows: DataFrame, block: str, order: list[str]) -> DataFrame:
    """Add to ``overtook`` the rows of the same ``block`` that come before in ``order`` and exit later."""
    def count(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(order)
        return group.assign(overtook=group["overtook"] + earlier_greater(group["exit_rank"].to_numpy()))

    return rows.groupBy(*SECTION, block).applyInPandas(count, rows.schema)


def _earlier_blocks(rows: DataFrame) -> DataFrame:
    """Per section and pair of blocks, ``ahead``: rows of earlier entry blocks and later exit blocks."""
    cells = rows.groupBy(*SECTION, "entry_block", "exit_block").agg(F.count("*").alias("n"))
    last = rows.groupBy(*SECTION).agg(F.max("entry_block").alias("last"))
    grid = (last.withColumn("entry_block", F.explode(F.sequence(F.lit(0), "last")))
            .withColumn("exit_block", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
            .join(cells, [*SECTION, "entry_block", "exit_block"], "left"))
    later = Window.partitionBy(*SECTION, "entry_block").orderBy(F.desc("exit_block")).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*SECTION, "exit_block").orderBy("entry_block").rowsBetween(Window.unboundedPreceding, -1)
    return (grid.withColumn("later", F.coalesce(F.sum("n").over(later), F.lit(0)))
            .withColumn("ahead", F.coalesce(F.sum("later").over(earlier), F.lit(0))).drop("n", "later"))


def overtakes(passes: DataFrame, least_block: int = LEAST_BLOCK) -> DataFrame:
    """``overtook`` and ``overtaken_by`` of every participation on every section it passes.

    Equal times at either end are no overtaking.
    """
    passes = cut_lineage(passes, "section_passes")
    size = passes.groupBy(*SECTION).agg(
        F.greatest(F.lit(least_block), F.ceil(F.sqrt(F.count("*")))).cast("int").alias("block"))
    ranked = passes
    for name, first, second in (("entry_rank", "entered", "left"), ("exit_rank", "left", "entered")):
        ranked = bucketed_rank(ranked, SECTION, [F.col(first), F.col(second), F.col("athlete_id")],
                               F.date_trunc("minute", first), name, "row_number")
    ranked = ranked.join(size, SECTION).select(
        *PARTICIPATION, "section", "from_split", "to_split", "entry_rank", "exit_rank",
        *(F.floor((F.col(f"{end}_rank") - 1) / F.col("block")).cast("int").alias(f"{end}_block") for end in ("entry", "exit")))
    ranked = cut_lineage(ranked, "section_ranks")
    rows = ranked.join(_earlier_blocks(ranked), [*SECTION, "entry_block", "exit_block"]).withColumnRenamed("ahead", "overtook")
    rows = _count_in_blocks(rows, "entry_block", ["entry_rank"])
    # Rows of one entry block are counted already: in order of exit they add nothing.
    rows = _count_in_blocks(rows, "exit_block", ["entry_block", "exit_rank"])
    return rows.select(*PARTICIPATION, "from_split", "to_split", "overtook",
                       (F.col("overtook") - F.col("entry_rank") + F.col("exit_rank")).alias("overtaken_by"))
