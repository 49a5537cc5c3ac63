"""Light/heavy isotope pairs of the paired mode.

The pair key is (experiment_id, peptide, replicate_norm, product_charge,
fragment_ion), where replicate_norm carries the repaired dilution prefix. All
work on pairs shuffles once, by experiment, peptide and dilution: the sheet names
concentrations by the same three, so joining them moves no ratio again, and
rows that share their text travel together and compress well. The spike-in
standard, measured in every run under many fragments, still spreads over its dilutions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.operators.current import current_rows

PAIR_KEY = ("experiment_id", "peptide", "replicate_norm", "product_charge", "fragment_ion")
LEVEL_KEY = ("experiment_id", "peptide", "dilution")


def pair_rows(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Current rows that can form pairs, with ``replicate_norm`` added."""
    cur = transitions if deduplicated else current_rows(transitions)
    return (cur.where(F.col("peptide").isNotNull() & F.col("replicate").isNotNull()
                      & F.col("product_charge").isNotNull() & F.col("fragment_ion").isNotNull())
            .withColumn("replicate_norm", C.normalized_replicate("replicate")))


def by_level(rows: DataFrame) -> DataFrame:
    """Pair rows with their run's ``dilution``, those of a peptide's dilution in one partition."""
    return rows.withColumn("dilution", C.dilution_of("replicate_norm")).repartition(*LEVEL_KEY)


def _ranked_pairs(rows: DataFrame) -> DataFrame:
    """Adds the group's count of non-null areas and each row's rank in
    precursor m/z order (null m/z last, ties by row_pos)."""
    order = [F.col("precursor_mz").asc_nulls_last(), F.col("row_pos").asc()]
    ranked = Window.partitionBy("dilution", *PAIR_KEY).orderBy(*order)
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (by_level(rows).withColumn("_n_areas", F.count("area").over(whole))
            .withColumn("_rank", F.row_number().over(ranked)))


def filter_complete_pairs(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Every row of each pair group holding exactly two non-null areas.

    Rows with a null area stay when the group still counts two areas.
    """
    ranked = _ranked_pairs(pair_rows(transitions, deduplicated))
    return (ranked.where(F.col("_n_areas") == 2)
            .select("experiment_id", "row_pos", "peptide", "replicate_norm", "product_charge",
                    "fragment_ion", "precursor_mz", "area"))


def ratio_expr(light: str = "area_min", heavy: str = "area_max"):
    """heavy / light; +inf when the light area is 0 (also 0/0); null when an area is missing."""
    lo, hi = F.col(light), F.col(heavy)
    return (F.when(lo == 0, F.lit(C.INF))
            .when(lo.isNull() | hi.isNull(), F.lit(None).cast("double"))
            .otherwise(hi / lo))


def isotope_area_ratios(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per complete pair group: light area, heavy area and heavy/light ratio.

    The first two rows in m/z order are light then heavy (not smaller then
    larger).
    """
    return ratios_by_level(transitions, deduplicated).drop("dilution")


def ratios_by_level(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """:func:`isotope_area_ratios` with each run's ``dilution``. The window, the following
    aggregate and a join to the sheet share one partitioning, so they cost one shuffle."""
    ranked = _ranked_pairs(pair_rows(transitions, deduplicated))
    pairs = (ranked.where((F.col("_n_areas") == 2) & (F.col("_rank") <= 2))
             .groupBy("dilution", *PAIR_KEY)
             .agg(F.max(F.when(F.col("_rank") == 1, F.col("area"))).alias("area_min"),
                  F.max(F.when(F.col("_rank") == 2, F.col("area"))).alias("area_max")))
    return pairs.select(*PAIR_KEY, "area_min", "area_max", ratio_expr().alias("area_ratio"), "dilution")


def _pair_groups(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    return (by_level(pair_rows(transitions, deduplicated)).groupBy("dilution", *PAIR_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("area").alias("n_areas"),
                 F.count_distinct("precursor_mz").alias("n_mz")))


def pair_size_histogram(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per experiment, the number of pair groups holding each count of non-null areas."""
    sizes = (pair_rows(transitions, deduplicated).groupBy(*PAIR_KEY)
             .agg(F.count("area").alias("pair_size")))
    return (sizes.groupBy("experiment_id", "pair_size")
            .agg(F.count(F.lit(1)).alias("groups")))


def incomplete_isotope_pairs(transitions: DataFrame, paired_experiments: DataFrame,
                             deduplicated: bool = False) -> DataFrame:
    """Pair groups of paired experiments dropped for not holding exactly two areas.

    ``paired_experiments`` lists the experiment ids to report on (one row each).
    """
    groups = _pair_groups(transitions, deduplicated).where(F.col("n_areas") != 2)
    return (groups.join(F.broadcast(paired_experiments.select("experiment_id")), "experiment_id", "left_semi")
            .select(*PAIR_KEY, "n_rows", "n_areas", "n_mz"))
