"""Least-squares calibration lines, one per curve.

Paired curves fit the known concentration on the isotope ratio (x = ratio),
pooling all replicates of a peptide fragment. Single-mode curves fit the mean
intensity on the concentration (x = concentration), pooling washes and
proteins, unweighted by the cell's area count. Every curve key starts with
experiment_id and peptide, so labels of different peptides never collide.

Fits are grouped aggregates of fixed-size state (see
:mod:`peakline.functions.stats`); the fitted table holds one row per curve and
is joined back to its points, broadcast when Spark's size checks allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.functions.stats import fit_lines

RATIO_CURVE_KEY = ("experiment_id", "peptide", "plot_cat")
INTENSITY_CURVE_KEY = ("experiment_id", "peptide", "regression_category")


def label_ratio_points(points: DataFrame) -> DataFrame:
    """Charged fragment name, plot_cat and plot_cat_grp on paired points.

    ``fragment_ion`` becomes the charged name; the raw name is kept as
    ``fragment_raw`` for ordering.
    """
    plot_cat = C.plot_cat_of("peptide", "fragment_ion", "product_charge")
    return (points.withColumn("fragment_raw", F.col("fragment_ion"))
            .withColumn("plot_cat", plot_cat)
            .withColumn("plot_cat_grp", C.plot_cat_grp_of(plot_cat))
            .withColumn("fragment_ion", C.charged_fragment("fragment_ion", "product_charge")))


def fit_ratio_curves(points: DataFrame) -> DataFrame:
    """Per (experiment, peptide, plot_cat): n_points, gradient, intercept, r2
    of heavy_conc on area_ratio."""
    return fit_lines(points, RATIO_CURVE_KEY, x="area_ratio", y="heavy_conc", slope_name="gradient")


def regression_category(peptide: str = "peptide", condition: str = "condition",
                        label: str = "fragment_ion_charged"):
    return F.concat(F.col(peptide), F.lit("_"), F.col(condition), F.lit("_"), F.col(label))


def fit_intensity_curves(points: DataFrame) -> DataFrame:
    """Per (experiment, peptide, regression_category): n_points, slope, intercept,
    r2 of area_mean on concentration_ng_mL."""
    if "regression_category" not in points.columns:
        points = points.withColumn("regression_category", regression_category())
    return fit_lines(points, INTENSITY_CURVE_KEY, x="concentration_ng_mL", y="area_mean",
                     slope_name="slope")
