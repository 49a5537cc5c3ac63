"""Fast profiling of very large exports with bounded-error aggregates.

Distinct counts use HyperLogLog++ and quantiles use Spark's Greenwald-Khanna
percentile sketch; both keep a fixed-size state per group and merge map-side,
so a group's cost does not grow with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.operators.current import current_rows

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_peptides(transitions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per experiment: estimated numbers of distinct peptide and replicate texts."""
    return transitions.groupBy("experiment_id").agg(
        F.approx_count_distinct("peptide", rsd).cast("double").alias("approx_peptides"),
        F.approx_count_distinct("replicate", rsd).cast("double").alias("approx_replicates"))


def approx_area_quantiles(transitions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per experiment and fragment kind (precursor or product): exact row count and
    approximate median, 90th and 99th percentile of finite peak areas."""
    cur = current_rows(transitions).where(C.finite("area"))
    kind = F.when(F.col("fragment_ion").startswith("precursor"), F.lit("precursor")) \
        .otherwise(F.lit("product"))
    q = F.percentile_approx("area", [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("experiment_id", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("experiment_id", "kind", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_fragments(transitions: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent fragment ions over all current rows, with their counts.

    Fragment names are few (bounded by ion chemistry), so the per-name count is
    a partial aggregate whose shuffle carries one row per name and task; the
    counts are therefore exact, well within any sketch's error bound. The top k
    are taken with a distributed ordered limit.
    """
    cur = current_rows(transitions).where(F.col("fragment_ion").isNotNull())
    counts = cur.groupBy("fragment_ion").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    top = counts.orderBy(F.col("approx_rows").desc(), F.col("fragment_ion").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("approx_rows").desc(), F.col("fragment_ion").asc()))
    return top.select(rank.cast("int").alias("rank"), "fragment_ion", "approx_rows")
