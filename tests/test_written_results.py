"""Calibration jobs write their result table and leave nothing else behind."""

from __future__ import annotations

import os

import pytest

from frames import diff_tables
from peakline.plans import intensity, paired
from peakline.session import checkpoint_dir
from peakline.sources.tables import read_table


@pytest.mark.parametrize("calibrate", [paired.calibrate_paired, intensity.calibrate_intensity, intensity.calibrate_basic])
def test_result_is_written_once_and_intermediates_go(spark, data_dir, tmp_path, calibrate):
    tables = [read_table(spark, f"{data_dir}/sf0.001", name) for name in ("transitions", "sheet_cells")]
    work = checkpoint_dir(spark).removeprefix("file:") + "/peakline"
    os.makedirs(work, exist_ok=True)
    before = set(os.listdir(work))
    path = str(tmp_path / "results")
    written = calibrate(*tables, output_path=path)
    assert set(os.listdir(work)) == before
    assert written.inputFiles() and all(path in f for f in written.inputFiles())
    expected = calibrate(*tables)
    assert written.columns == expected.columns
    assert diff_tables(written.toPandas(), expected.toPandas()) == []
    again = calibrate(*tables, output_path=path)
    assert again.count() == expected.count()
