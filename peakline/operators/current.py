"""Current rows of the peak-area table.

An export line can be loaded more than once: as exact copies, or re-exported
later with a newer ``loaded_at``. The current row of a line
(``experiment_id``, ``row_pos``) is its copy with the latest ``loaded_at``;
copies with equal ``loaded_at`` are identical, so any of them will do.

The dedup is a ``row_number() == 1`` window. Its shuffle deals out stretches of
neighbouring lines, not single ones: exports list a peptide's lines together, so
what they share is compressed, which halves the shuffle, and the staged rows stay
in file order. It runs before any filter on row content, because a later copy is
what decides what a line holds.

Most lines are loaded once. :func:`current_rows_in_place` moves only the stretches in
which one was not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions.columns import nan_to_null
from peakline.session import clustered_for_write, stage_table

LINE_KEY = ("experiment_id", "row_pos")

# Neighbouring lines that a shuffle keeps together.
STRETCH = 4096

# What the calibration jobs read of a line.
CALIBRATION_COLUMNS = ("experiment_id", "row_pos", "peptide", "protein", "replicate",
                       "precursor_mz", "product_charge", "fragment_ion", "area")


def current_rows(transitions: DataFrame, nan_area_as_null: bool = True, for_write: bool = False) -> DataFrame:
    """One row per (experiment_id, row_pos): the copy with the latest loaded_at.

    A NaN area becomes null, as a missing area in the export. With ``for_write`` the rows lie in
    ranges of experiments and lines, so that a write partitioned by these moves them no further.
    """
    w = Window.partitionBy("_stretch", *LINE_KEY).orderBy(F.col("loaded_at").desc())
    stretches = transitions.withColumn("_stretch", F.floor(F.col("row_pos") / STRETCH))
    placed = (clustered_for_write(stretches, "experiment_id", "_stretch") if for_write
              else stretches.repartition("experiment_id", "_stretch"))
    cur = (placed.withColumn("_rn", F.row_number().over(w))
           .where(F.col("_rn") == 1).drop("_rn", "_stretch"))
    if nan_area_as_null and "area" in transitions.columns:
        cur = cur.withColumn("area", nan_to_null("area"))
    return cur


def reloaded_stretches(transitions: DataFrame) -> DataFrame:
    """(_experiment, _reloaded): the stretches with an export line that has several copies.

    Lines are counted by 64 neighbours, each of which has its bit in one number. More rows than
    bits mean that a line came again.
    """
    bits = F.bit_or(F.expr("shiftleft(1L, cast(row_pos & 63 as int))"))
    return (transitions.groupBy("experiment_id", F.shiftright("row_pos", 6).alias("_lines"))
            .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.bit_count(bits), F.lit(0)).alias("_different"))
            .where("_n > _different")
            .select(F.col("experiment_id").alias("_experiment"), F.floor(F.col("_lines") * 64 / STRETCH).alias("_reloaded"))
            .distinct())


def current_rows_in_place(transitions: DataFrame) -> DataFrame:
    """The rows of :func:`current_rows`, most of them where they were read.

    Only stretches with a line that was loaded again are shuffled. Their list is broadcast: it has
    at most one short row for thousands of lines.
    """
    reloaded = F.broadcast(reloaded_stretches(transitions))
    here = (F.col("experiment_id").eqNullSafe(F.col("_experiment"))
            & F.floor(F.col("row_pos") / STRETCH).eqNullSafe(F.col("_reloaded")))
    once = transitions.join(reloaded, here, "left_anti")
    if "area" in transitions.columns:
        once = once.withColumn("area", nan_to_null("area"))
    return once.unionByName(current_rows(transitions.join(reloaded, here, "left_semi")))


def staged_current_rows(transitions: DataFrame, *more: str) -> DataFrame:
    """The current rows, written once for plans that read them several times: the
    columns that calibration uses, and ``more``."""
    return stage_table(current_rows_in_place(transitions).select(*CALIBRATION_COLUMNS, *more), "current-rows")
