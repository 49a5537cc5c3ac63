"""Rows are moved no more often than a job needs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakline.operators.current import STRETCH, current_rows, current_rows_in_place
from peakline.operators.profile import detect_isotope_pairs
from peakline.plans import jobs, paired
from peakline.session import write_results
from peakline.sources.tables import TRANSITIONS_SCHEMA, read_table
from test_plans import plan_text


@pytest.fixture
def large_tables(spark):
    """Spark plans as for tables too large to broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_choosing_experiments_moves_no_rows(spark, data_dir, large_tables):
    text = plan_text(jobs.incomplete_isotope_pairs_job(spark, f"{data_dir}/sf0.001"))
    assert not [line for line in text.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]


def test_dropped_points_come_from_one_pass_over_the_ratios(spark, data_dir, large_tables):
    text = plan_text(jobs.drop_invalid_points_job(spark, f"{data_dir}/sf0.001"))
    reads = [line for line in text.splitlines() if "FileScan parquet" in line and "precursor_mz" in line.split("Batched")[0]]
    assert len(reads) == 1


def test_neighbouring_lines_stay_together(spark):
    lines = spark.range(1, 40_001).selectExpr("id % 1 as experiment_id", "id as row_pos", "current_timestamp() as loaded_at")
    placed = current_rows(lines).select("row_pos", F.spark_partition_id().alias("part"))
    stretches = placed.groupBy(F.floor(F.col("row_pos") / 1024).alias("s")).agg(F.count_distinct("part").alias("n"))
    assert placed.count() == 40_000 and stretches.agg(F.max("n")).first()[0] == 1


def test_written_runs_lie_together(spark, tmp_path):
    rows = spark.range(600).select(F.lit(1).cast("bigint").alias("experiment_id"), F.lit("PEPA").alias("peptide"),
                                   F.concat(F.lit("D"), F.col("id") % 7).alias("replicate"))
    write_results(rows, str(tmp_path / "results"))
    for file in (tmp_path / "results" / "experiment_id=1").glob("*.parquet"):
        runs = [r.replicate for r in spark.read.parquet(str(file)).coalesce(1).collect()]
        assert runs == sorted(runs)


@pytest.mark.parametrize("second_run, expected", [("D1_S_A_01", True), ("D1_S_A_02", False)])
def test_pairs_are_found_behind_an_ion_that_only_shifts_between_runs(spark, second_run, expected):
    def line(pos, peptide, replicate, mz):
        return {"experiment_id": 1, "row_pos": pos, "peptide": peptide, "replicate": replicate, "precursor_mz": mz,
                "fragment_ion": "y7"}
    rows = [line(1, "PEPA", "D1_S_A_01", 500.0), line(2, "PEPA", "D1_S_A_02", 504.0),
            line(3, "PEPB", "D1_S_A_01", 600.0), line(4, "PEPB", second_run, 604.0)]
    found = detect_isotope_pairs(spark.createDataFrame(rows, TRANSITIONS_SCHEMA), deduplicated=True).collect()
    assert [tuple(r) for r in found] == [(1, expected)]


def test_small_profiles_are_shared_by_all_tasks(spark, data_dir):
    assert "REPARTITION_BY_NUM" in plan_text(jobs.protein_profiles_job(spark, f"{data_dir}/sf0.001"))


def test_labels_are_made_after_points_have_moved(spark, data_dir, large_tables):
    tables = [read_table(spark, f"{data_dir}/sf0.001", name) for name in ("transitions", "sheet_cells")]
    text = plan_text(paired.calibrate_paired(*tables))
    made = [line for line in text.splitlines() if "AS order_comp" in line or "AS rep_partial" in line]
    moved = [line for line in text.splitlines() if "SortMergeJoin" in line]
    assert made and moved and text.index(made[0]) < text.index(moved[0]) and len(made) == 1


def test_merged_lines_move_once(spark):
    lines = spark.createDataFrame([], TRANSITIONS_SCHEMA)
    placed = current_rows(lines, for_write=True).sortWithinPartitions("experiment_id", "row_pos")
    assert len([line for line in plan_text(placed).splitlines() if "Exchange" in line]) <= 1


def test_order_of_results_needs_no_fits(spark, data_dir):
    assert "regr_" not in plan_text(jobs.order_results_job(spark, f"{data_dir}/sf0.001"))


def test_only_stretches_with_reloaded_lines_move(spark):
    once = spark.range(40_000).selectExpr("1L as experiment_id", "id as row_pos", "timestamp'2024-01-01' as loaded_at", "1.0D as area")
    again = once.where("row_pos = 5000").selectExpr("experiment_id", "row_pos", "timestamp'2024-02-01' as loaded_at", "2.0D as area")
    unnumbered = again.union(again).selectExpr("experiment_id", "cast(null as long) as row_pos", "loaded_at", "area")
    lines = once.union(again).union(unnumbered).withColumn("read_in", F.spark_partition_id())
    found = current_rows_in_place(lines)
    assert found.drop("read_in").exceptAll(current_rows(lines).drop("read_in")).isEmpty() and found.count() == 40_001
    assert [r.area for r in found.where("row_pos = 5000").collect()] == [2.0]
    stayed = found.where(F.col("read_in") == F.spark_partition_id())
    assert stayed.count() >= 40_000 - STRETCH
