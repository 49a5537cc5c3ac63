"""Name parsing and curve labels, as distinct-value tables.

Each operator reads the peak-area table and returns one row per distinct name
(or name combination) with what the processing modes read from it. The
distinct step is a grouped aggregate, reduced map-side before its shuffle, so a
name that covers a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.operators.current import current_rows


def normalize_replicates(transitions: DataFrame) -> DataFrame:
    """Replicate names with the dilution prefix repaired: ``1_x`` becomes ``D1_x``."""
    reps = (transitions.where(F.col("replicate").isNotNull())
            .select("experiment_id", "replicate").distinct())
    return reps.select("experiment_id", "replicate",
                       C.normalized_replicate("replicate").alias("replicate_norm"))


def dilution_run_columns(peptide: str = "peptide", rep_norm: str = "replicate_norm") -> list:
    """Columns that paired mode reads from a normalized replicate name."""
    dil = C.dilution_of(rep_norm)
    return [
        dil.alias("dilution"),
        F.concat(F.col(peptide), F.lit("_"), dil).alias("peptide_dilution_name"),
        C.order_comp_of(rep_norm).alias("order_comp"),
        C.rep_partial_of(rep_norm).alias("rep_partial"),
        C.fit_param_grp_of(peptide, rep_norm).alias("fit_param_grp"),
    ]


def annotate_dilution_runs(transitions: DataFrame) -> DataFrame:
    """Per (experiment, peptide, replicate): dilution, run order, partial name and QC group."""
    runs = (transitions.where(F.col("peptide").isNotNull() & F.col("replicate").isNotNull())
            .select("experiment_id", "peptide", "replicate").distinct())
    runs = runs.withColumn("replicate_norm", C.normalized_replicate("replicate"))
    return runs.select("experiment_id", "peptide", "replicate", "replicate_norm",
                       *dilution_run_columns())


def condition_columns(rep: str = "replicate") -> list:
    """Day (as digits text), condition and wash type of a condition-series run."""
    return [
        C.day_text_of(rep).alias("day_text"),
        C.condition_of(rep).alias("condition"),
        C.wash_of(rep).alias("wash_type"),
    ]


def annotate_conditions(transitions: DataFrame) -> DataFrame:
    """Per (experiment, replicate): day, condition and wash type from the name."""
    reps = (transitions.where(F.col("replicate").isNotNull())
            .select("experiment_id", "replicate").distinct())
    return reps.select("experiment_id", "replicate",
                       C.day_text_of("replicate").try_cast("int").alias("day"),
                       C.condition_of("replicate").alias("condition"),
                       C.wash_of("replicate").alias("wash_type"))


def label_curves(transitions: DataFrame) -> DataFrame:
    """Per (experiment, peptide, fragment, charge): the curve labels of both modes."""
    frags = (transitions.where(F.col("peptide").isNotNull() & F.col("fragment_ion").isNotNull())
             .select("experiment_id", "peptide", "fragment_ion", "product_charge").distinct())
    plot_cat = C.plot_cat_of("peptide", "fragment_ion", "product_charge")
    charged = C.charged_fragment("fragment_ion", "product_charge")
    return frags.select(
        "experiment_id", "peptide", "fragment_ion", "product_charge",
        charged.alias("fragment_ion_charged"),
        plot_cat.alias("plot_cat"),
        C.plot_cat_grp_of(plot_cat).alias("plot_cat_grp"),
        charged.alias("single_label"),
    )


def replicate_name_audit(transitions: DataFrame) -> DataFrame:
    """Per replicate name: what each mode reads from it and which naming faults it shows.

    Flags names with outer white space, names the dilution repair changes, and
    zero-padded dilutions (``D03``) that never meet a ``D3`` sheet column; and
    gives the day, condition and wash that single mode would read, so runs that
    silently drop out (no tokens at all) stand out.
    """
    cur = current_rows(transitions).where(F.col("replicate").isNotNull())
    reps = cur.groupBy("experiment_id", "replicate").agg(F.count(F.lit(1)).alias("n_rows"))
    norm = C.normalized_replicate("replicate")
    day = C.day_text_of("replicate").try_cast("int")
    cond, wash = C.condition_of("replicate"), C.wash_of("replicate")
    return reps.select(
        "experiment_id", "replicate", "n_rows",
        (F.col("replicate") != F.trim("replicate")).alias("outer_space"),
        (norm != F.col("replicate")).alias("prefixed"),
        C.first_token(norm).rlike(r"^D0[0-9]+$").alias("zero_padded"),
        C.dilution_of(norm).alias("dilution"),
        day.alias("day"), cond.alias("condition"), wash.alias("wash_type"),
        (day.isNull() & cond.isNull() & wash.isNull()).alias("no_tokens"),
    )
