"""Attach known concentrations to calibration points.

Both joins are inner equi-joins that also carry ``experiment_id``, so sheets of
different experiments never meet. The sheet side is small next to the points;
Spark broadcasts it when its size estimate, or with adaptive execution its
measured size, is under the broadcast threshold, and falls back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.operators.annotate import dilution_run_columns

RATIO_POINT_COLUMNS = ("experiment_id", "peptide", "replicate_norm", "product_charge",
                       "fragment_ion", "area_ratio", "area_min", "area_max",
                       "peptide_dilution_name", "peptides", "dilution", "heavy_conc")


def match_ratio_concentrations(ratios: DataFrame, dilutions: DataFrame, how: str = "inner") -> DataFrame:
    """Ratios joined to sheet concentrations by exact peptide and dilution text,
    before any point is dropped, with run order, partial name and QC group. A
    peptide listed twice on the sheet doubles its points. Unmatched ratios are gone,
    or with ``how="left"`` have no concentration."""
    ratios = ratios.withColumn("dilution", C.dilution_of("replicate_norm")) if "dilution" not in ratios.columns else ratios
    sheet = dilutions.select("experiment_id", F.col("peptides").alias("peptide"), "dilution", "heavy_conc")
    names = dilution_run_columns("peptide", "replicate_norm")[1:]
    return (ratios.join(sheet, ["experiment_id", "peptide", "dilution"], how)
            .select("*", *names, F.col("peptide").alias("peptides")))


def drop_unusable_ratio_points(matched: DataFrame) -> DataFrame:
    """Drop points with any missing (or NaN) value, then infinite ratios.

    An infinite concentration stays, since only the ratio is checked after the
    missing-value drop; a zero heavy area gives ratio 0 and stays.
    """
    cols = [c for c in RATIO_POINT_COLUMNS if c in matched.columns]
    return (matched.na.drop(how="any", subset=cols)
            .where(F.abs(F.col("area_ratio")) != F.lit(float("inf"))))


def join_ratio_concentrations(ratios: DataFrame, dilutions: DataFrame) -> DataFrame:
    """Isotope ratios with their heavy-standard concentration, unusable points dropped."""
    return drop_unusable_ratio_points(match_ratio_concentrations(ratios, dilutions))


def join_intensity_concentrations(cells: DataFrame, timepoints: DataFrame) -> DataFrame:
    """Intensity cells with their concentration, matched by exact peptide text and
    numeric day (``D01`` and ``D1`` both meet day 1); cells without one drop."""
    sheet = timepoints.select("experiment_id", F.col("peptides").alias("peptide"), "day",
                              "concentration_ng_mL")
    joined = (cells.join(sheet, ["experiment_id", "peptide", "day"])
              .where(F.col("concentration_ng_mL").isNotNull()))
    return joined.select(*cells.columns, "concentration_ng_mL")
