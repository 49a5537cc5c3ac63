"""Per-experiment format profile and processing-mode choice.

* ``paired_ratio`` when some (peptide, replicate as loaded, fragment) holds
  more than one distinct precursor m/z (light and heavy forms);
* else ``single_intensity`` when the first exported replicate name carries a
  condition or wash marker;
* else ``single_basic``.

All profile tables hold one row per experiment. They are built from partial
aggregates, so the few, very large experiments never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.operators.current import staged_current_rows

PAIRED, SINGLE, BASIC = "paired_ratio", "single_intensity", "single_basic"


def detect_isotope_pairs(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """(experiment_id, has_pairs) for every experiment with peak-area rows.

    Charges are ignored, and names are compared exactly as loaded.

    Runs are compared only where they can decide: an ion with one m/z over all runs holds no
    pair, and one ion with a pair settles its experiment. So the runs of one possible ion per
    experiment come first, and those of all ions only in experiments which that leaves open.
    """
    cur = transitions if deduplicated else staged_current_rows(transitions)
    ion = ("experiment_id", "peptide", "fragment_ion")

    def several_mz(rows: DataFrame, *key: str) -> DataFrame:
        spread = rows.dropna(subset=key).groupBy(*key).agg(F.min("precursor_mz").alias("_lo"), F.max("precursor_mz").alias("_hi"))
        return spread.where("_lo < _hi")

    def with_pairs(rows: DataFrame) -> DataFrame:
        return several_mz(rows, *ion, "replicate").select("experiment_id").distinct()

    possible = (several_mz(cur, *ion).groupBy("experiment_id")
                .agg(F.min(F.struct("peptide", "fragment_ion")).alias("_ion")).select("experiment_id", "_ion.*"))
    settled = with_pairs(cur.join(F.broadcast(possible), list(ion), "left_semi"))
    left_open = possible.join(settled, "experiment_id", "left_anti")
    paired = settled.union(with_pairs(cur.join(F.broadcast(left_open), "experiment_id", "left_semi")))
    return (cur.select("experiment_id").distinct().join(paired.withColumn("_paired", F.lit(True)), "experiment_id", "left")
            .select("experiment_id", F.col("_paired").isNotNull().alias("has_pairs")))


def of_paired_experiments(current: DataFrame) -> DataFrame:
    """The current rows of the experiments that hold isotope pairs.

    The list has one row per experiment and is broadcast, so the rows stay where they are.
    """
    paired = detect_isotope_pairs(current, deduplicated=True).where("has_pairs")
    return current.join(F.broadcast(paired), "experiment_id", "left_semi")


def detect_conditions(transitions: DataFrame) -> DataFrame:
    """(experiment_id, first_replicate, has_conditions) from the row with the
    lowest row_pos; copies of a line agree, so no dedup is needed.

    The lowest row_pos is a fixed-width aggregate; the name is then fetched by
    joining back to the one-row-per-experiment result.
    """
    first_pos = transitions.groupBy("experiment_id").agg(F.min("row_pos").alias("row_pos"))
    first = (transitions.select("experiment_id", "row_pos", "replicate")
             .join(F.broadcast(first_pos), ["experiment_id", "row_pos"], "left_semi")
             .groupBy("experiment_id").agg(F.min("replicate").alias("first_replicate")))
    return first.select("experiment_id", "first_replicate",
                        C.has_condition_marker("first_replicate").alias("has_conditions"))


def mode_of(has_pairs: Column, has_conditions: Column) -> Column:
    return (F.when(F.coalesce(has_pairs, F.lit(False)), F.lit(PAIRED))
            .when(F.coalesce(has_conditions, F.lit(False)), F.lit(SINGLE))
            .otherwise(F.lit(BASIC)))


def experiment_modes(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """(experiment_id, has_pairs, has_conditions, mode) per experiment with rows."""
    pairs = detect_isotope_pairs(transitions, deduplicated)
    conds = detect_conditions(transitions)
    prof = pairs.join(conds, "experiment_id", "full")
    return prof.select("experiment_id", "has_pairs", "has_conditions",
                       mode_of(F.col("has_pairs"), F.col("has_conditions")).alias("mode"))


def profile_dataset(transitions: DataFrame, sheet_cells: DataFrame,
                    deduplicated: bool = False) -> DataFrame:
    """Per experiment: sizes, detected pairing and conditions, dilution headers, mode.

    ``n_dilution_headers`` counts distinct sheet header texts beginning with an
    upper-case ``D`` as typed, so a ``Description`` column counts too.
    """
    cur = transitions if deduplicated else staged_current_rows(transitions)
    sizes = cur.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("peptide").alias("n_peptides"),
        F.count_distinct("replicate").alias("n_replicates"))
    headers = (sheet_cells.where(F.col("header").startswith("D"))
               .groupBy("experiment_id").agg(F.count_distinct("header").alias("n_dilution_headers")))
    modes = experiment_modes(cur, deduplicated=True)
    out = (sizes.join(modes, "experiment_id", "left")
           .join(headers, "experiment_id", "left"))
    return out.select(
        "experiment_id", "n_rows", "n_peptides", "n_replicates",
        F.coalesce(F.col("n_dilution_headers"), F.lit(0)).cast("bigint").alias("n_dilution_headers"),
        F.coalesce(F.col("has_pairs"), F.lit(False)).alias("has_pairs"),
        F.coalesce(F.col("has_conditions"), F.lit(False)).alias("has_conditions"),
        "mode")
