"""Reports on samples: protein amounts, sample preparations and disturbed fragments.

Medians are exact. Each is taken over the peptides or ions of one experiment, whose number the measured
organism bounds, not the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.functions.stats import fit_lines
from peakline.operators.current import staged_current_rows
from peakline.operators.curves import fit_ratio_curves
from peakline.operators.pairs import isotope_area_ratios
from peakline.operators.profile import of_paired_experiments
from peakline.plans.paired import paired_points
from peakline.plans.reports import peptide_best_fragment

# Share by which a fragment's heavy signal may depart from its light signal.
INTERFERENCE_LIMIT = 0.3


def protein_quantities(transitions: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """Per experiment, run and protein: the median concentration that its peptides' best curves predict.

    Runs need no known dilution. A peptide counts only if its experiment names exactly one protein for it;
    a group of accessions in one text is one protein.
    """
    current = of_paired_experiments(staged_current_rows(transitions))
    best = peptide_best_fragment(fit_ratio_curves(paired_points(current, sheet_cells, deduplicated=True)))
    proteins = (current.where("protein is not null").select("experiment_id", "peptide", "protein").distinct()
                .groupBy("experiment_id", "peptide")
                .agg(F.count(F.lit(1)).alias("n_proteins"), F.min("protein").alias("protein"))
                .where("n_proteins = 1"))
    quantifiers = best.join(proteins, ["experiment_id", "peptide"]).select(
        "experiment_id", "peptide", "protein", "plot_cat", "gradient", "intercept")
    ratios = isotope_area_ratios(current, deduplicated=True).where(C.finite("area_ratio"))
    predicted = (ratios.withColumn("plot_cat", C.plot_cat_of("peptide", "fragment_ion", "product_charge"))
                 .join(quantifiers, ["experiment_id", "peptide", "plot_cat"])
                 .withColumn("conc", F.col("gradient") * F.col("area_ratio") + F.col("intercept")))
    return predicted.groupBy("experiment_id", "replicate_norm", "protein").agg(
        F.count_distinct("peptide").alias("n_peptides"), F.median("conc").alias("median_conc"),
        F.min("conc").alias("min_conc"), F.max("conc").alias("max_conc"))


def compare_preparations(points: DataFrame) -> DataFrame:
    """Per experiment and sample preparation (condition and wash): how strong and how linear its ions
    respond, relative to the same ions in the other preparations.

    ``points`` are intensity cells with their concentration. Only ions with a fitted line in every
    preparation of their experiment count, so all preparations are compared over the same ions.
    """
    preparation = ["experiment_id", "condition", "wash_type"]
    ion = ["experiment_id", "peptide", "fragment_ion_charged"]
    lines = fit_lines(points, [*ion, "condition", "wash_type"], x="concentration_ng_mL", y="area_mean",
                      slope_name="slope")
    totals = lines.select(*preparation).distinct().groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n_all"))
    of_ion = Window.partitionBy(*ion)
    compared = (lines.where("slope is not null").withColumn("n_fitted", F.count(F.lit(1)).over(of_ion))
                .withColumn("mean_slope", F.avg("slope").over(of_ion)).join(totals, "experiment_id")
                .where("n_fitted = n_all and mean_slope <> 0"))
    return compared.groupBy(*preparation).agg(
        F.count(F.lit(1)).alias("n_ions"),
        F.median(F.col("slope") / F.col("mean_slope")).alias("median_relative_slope"),
        F.median("r2").alias("median_r2"))


def fragment_interference(transitions: DataFrame, limit: float = INTERFERENCE_LIMIT) -> DataFrame:
    """Fragments whose share of a peptide's heavy signal departs from their share of its light signal.

    Light and heavy forms break up alike, so within a run both shares should agree; a departure beyond
    ``limit`` points to another substance under one of the peaks. A window holds one peptide's fragments
    in one run.
    """
    group = Window.partitionBy("experiment_id", "peptide", "replicate_norm")
    ratios = isotope_area_ratios(of_paired_experiments(staged_current_rows(transitions)), deduplicated=True)
    usable = ratios.where(C.finite("area_min") & C.finite("area_max") & (F.col("area_min") > 0) & (F.col("area_max") > 0))
    shares = (usable.withColumn("n", F.count(F.lit(1)).over(group))
              .withColumn("light_share", F.col("area_min") / F.sum("area_min").over(group))
              .withColumn("heavy_share", F.col("area_max") / F.sum("area_max").over(group))
              .where("n > 1").withColumn("deviation", F.col("heavy_share") / F.col("light_share") - 1))
    return shares.select("experiment_id", "peptide", "replicate_norm", "product_charge", "fragment_ion",
                         "light_share", "heavy_share", "deviation",
                         (F.abs("deviation") > limit).alias("interfered"))
