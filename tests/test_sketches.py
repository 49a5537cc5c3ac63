"""Bounded-error profiling aggregates checked against exact counts and ranks
computed by brute force in pandas over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from peakline.operators import sketches
from peakline.sources.tables import TRANSITIONS_SCHEMA, read_table

SCALES = ["sf0.01", "odd"]


def _folder(data_dir: str, scale: str) -> str:
    return f"{data_dir}/{scale}"


def _transitions_pandas(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/transitions.parquet")


def _current_pandas(t: pd.DataFrame) -> pd.DataFrame:
    """One row per (experiment_id, row_pos): the copy with the latest loaded_at."""
    return (t.sort_values("loaded_at", ascending=False, kind="stable")
            .drop_duplicates(["experiment_id", "row_pos"], keep="first"))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_bounds(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    got = sketches.approx_distinct_peptides(read_table(spark, folder, "transitions")).toPandas()
    t = _transitions_pandas(folder)
    exact = t.groupby("experiment_id").agg(peptides=("peptide", "nunique"),
                                           replicates=("replicate", "nunique")).reset_index()
    assert sorted(got["experiment_id"]) == sorted(exact["experiment_id"])
    m = got.merge(exact, on="experiment_id")
    for est, true in (("approx_peptides", "peptides"), ("approx_replicates", "replicates")):
        ok = (m[est] - m[true]).abs() <= 0.05 * m[true]
        assert ok.mean() >= 0.95, m.loc[~ok, ["experiment_id", est, true]]
        assert ((m[true] == 0) | (m[est] >= 1)).all()


def _rank_ok(sorted_values: np.ndarray, value: float, q: float, tol: float) -> bool:
    """True if ``value`` occurs in the sorted list at some 1-based rank within
    ``tol`` of q * n."""
    n = len(sorted_values)
    lo = np.searchsorted(sorted_values, value, side="left")
    hi = np.searchsorted(sorted_values, value, side="right")
    if hi == lo:
        return False
    target = q * n
    # Ranks lo+1 .. hi hold the value; take the one nearest the target.
    nearest = min(max(target, lo + 1), hi)
    return abs(nearest - target) <= tol


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_rank_error(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    got = sketches.approx_area_quantiles(read_table(spark, folder, "transitions")).toPandas()
    cur = _current_pandas(_transitions_pandas(folder))
    cur = cur[np.isfinite(cur["area"].astype(float))]
    cur = cur.assign(kind=np.where(cur["fragment_ion"].fillna("").str.startswith("precursor"),
                                   "precursor", "product"))
    groups = {k: np.sort(g["area"].to_numpy(dtype=float))
              for k, g in cur.groupby(["experiment_id", "kind"])}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = groups[(row.experiment_id, row.kind)]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q, max(0.01 * len(values), 1.0)), (row, q)


@pytest.mark.parametrize("scale", SCALES)
def test_top_fragments_against_exact_counts(spark, data_dir, scale):
    folder = _folder(data_dir, scale)
    k = 20
    got = sketches.approx_top_fragments(read_table(spark, folder, "transitions"), k=k).toPandas()
    cur = _current_pandas(_transitions_pandas(folder))
    total = len(cur)
    exact = cur["fragment_ion"].dropna().value_counts()
    assert len(got) == min(k, len(exact))
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    # Ordered by count descending, ties by text.
    keys = list(zip(-got["approx_rows"], got["fragment_ion"]))
    assert keys == sorted(keys)
    tol = 0.001 * total
    for row in got.itertuples(index=False):
        assert abs(row.approx_rows - exact[row.fragment_ion]) <= tol
    kth = exact.sort_values(ascending=False).iloc[len(got) - 1]
    must = set(exact[exact > kth + tol].index)
    assert must <= set(got["fragment_ion"])


def test_top_fragments_k_larger_than_names(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, i, "P", None, "r", 1.0, 2, 1.0, 1, frag, 1.0, t0, t0)
            for i, frag in enumerate(["y1", "y1", "b2", None])]
    t = spark.createDataFrame(rows, TRANSITIONS_SCHEMA)
    got = [tuple(r) for r in sketches.approx_top_fragments(t, k=5).collect()]
    assert got == [(1, "y1", 2.0), (2, "b2", 1.0)]


def test_rank_helper():
    v = np.array([1.0, 2.0, 2.0, 3.0])
    assert _rank_ok(v, 2.0, 0.5, 0.0) and not _rank_ok(v, 3.0, 0.25, 0.5)
    assert not _rank_ok(v, 2.5, 0.5, 10) and math.isfinite(v.sum())
