"""Precursor intensities of the single-intensity mode.

Single mode calibrates on the monoisotopic precursor area. Runs are grouped
into cells by the day, condition and wash tokens of their replicate names, and
each cell's areas are averaged. The cell aggregate is partial (map-side), so a
cell holding a large share of the rows does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.operators.current import current_rows

CELL_KEY = ("experiment_id", "peptide", "protein", "day_text", "condition", "wash_type",
            "fragment_ion_charged")


def filter_precursor_ions(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Current rows whose fragment ion is exactly ``precursor`` (isotope peaks excluded)."""
    cur = transitions if deduplicated else current_rows(transitions)
    return cur.where(F.col("fragment_ion") == F.lit("precursor"))


def precursor_rows(transitions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Precursor rows annotated with day text, condition, wash and charged label."""
    prec = filter_precursor_ions(transitions, deduplicated)
    return prec.select(
        "experiment_id", "peptide", "protein", "replicate", "area",
        C.day_text_of("replicate").alias("day_text"),
        C.condition_of("replicate").alias("condition"),
        C.wash_of("replicate").alias("wash_type"),
        C.charged_fragment("fragment_ion", "product_charge").alias("fragment_ion_charged"),
    )


def pool_unlabelled_experiments(rows: DataFrame, eligible: DataFrame | None = None) -> DataFrame:
    """Treat experiments whose runs carry no condition as one condition.

    If no precursor row of an experiment has day, condition and wash all found,
    condition and wash become ``all`` on every row of that experiment, so each
    curve pools all runs of a peptide and ion. Other experiments are unchanged.
    With ``eligible`` (a table of experiment ids) only those experiments may be
    pooled, so one pass serves single-intensity and basic experiments together.
    The per-experiment flag is a one-row-per-experiment aggregate.
    """
    complete = (F.col("day_text").isNotNull() & F.col("condition").isNotNull()
                & F.col("wash_type").isNotNull())
    flags = rows.groupBy("experiment_id").agg(F.max(complete).alias("_labelled"))
    if eligible is not None:
        marked = eligible.select("experiment_id").distinct().withColumn("_eligible", F.lit(True))
        flags = (flags.join(marked, "experiment_id", "left")
                 .select("experiment_id",
                         (F.col("_labelled") | F.col("_eligible").isNull()).alias("_labelled")))
    pooled = rows.join(F.broadcast(flags), "experiment_id")
    return pooled.select(
        *[c for c in rows.columns if c not in ("condition", "wash_type")],
        F.when(F.col("_labelled"), F.col("condition")).otherwise(F.lit("all")).alias("condition"),
        F.when(F.col("_labelled"), F.col("wash_type")).otherwise(F.lit("all")).alias("wash_type"),
    )


def cells_from_rows(rows: DataFrame) -> DataFrame:
    """Mean, sample std, count and sum of the areas of each intensity cell."""
    keyed = rows.where(F.col("peptide").isNotNull() & F.col("protein").isNotNull()
                       & F.col("day_text").isNotNull() & F.col("condition").isNotNull()
                       & F.col("wash_type").isNotNull())
    cells = keyed.groupBy(*CELL_KEY).agg(
        F.avg("area").alias("area_mean"),
        F.stddev_samp("area").alias("area_std"),
        F.count("area").alias("area_count"),
        F.coalesce(F.sum("area"), F.lit(0.0)).alias("area_sum"),
    )
    return cells.withColumn("day", F.col("day_text").try_cast("int"))


CELL_COLUMNS = ("experiment_id", "peptide", "protein", "day", "condition", "wash_type",
                "fragment_ion_charged", "area_mean", "area_std", "area_count", "area_sum")


def aggregate_intensities(transitions: DataFrame, deduplicated: bool = False,
                          pool_unlabelled: bool = False) -> DataFrame:
    """Per cell (experiment, peptide, protein, day text, condition, wash, ion):
    area_mean, area_std, area_count and area_sum; ``day`` is the integer day."""
    rows = precursor_rows(transitions, deduplicated)
    if pool_unlabelled:
        rows = pool_unlabelled_experiments(rows)
    return cells_from_rows(rows).select(*CELL_COLUMNS)
