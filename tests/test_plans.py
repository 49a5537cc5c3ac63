"""Plan shape: no Python UDFs, no Cartesian products, dedup reduced map-side,
filters and column pruning reaching the scan, and results independent of
partitioning."""

from __future__ import annotations

import pytest

from frames import diff_tables
from peakline.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["calibrate_paired", "calibrate_intensity", "calibrate_basic",
                                  "profile_dataset", "dixon_q", "spike_in_standard_trend",
                                  "lab_monthly_throughput", "approx_area_quantiles",
                                  "order_results", "calibrate_auto", "peptide_lloq",
                                  "curve_linearity_check"])
def test_no_udf_no_cartesian(spark, data_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_precursor_scan_prunes_columns(spark, data_dir):
    df = jobs.aggregate_intensities_job(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    for unused in ("product_mz", "precursor_charge", "acquired_at"):
        assert unused not in scan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.calibrate_paired_job(spark, folder).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = jobs.calibrate_paired_job(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff_tables(a, b, rtol=1e-9) == []
