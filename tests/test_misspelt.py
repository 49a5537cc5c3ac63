"""Misspelt sheet peptides against a comparison of all pairs."""

from __future__ import annotations

import random

import duckdb
import pytest

from frames import diff_tables
from peakline.operators import misspelt
from peakline.plans import jobs


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            before, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("errors", [0, 1, 2, 3])
def test_near_texts_equal_comparing_all_pairs(spark, errors):
    # Made-up texts of two letters, from none to nine long, so that many are near each other.
    rng = random.Random(errors)
    left, right = ({(rng.randint(1, 2), "".join(rng.choices("AK", k=rng.randint(0, 9)))) for _ in range(70)} for _ in range(2))
    tables = [spark.createDataFrame([(g, t, t.lower()) for g, t in side], "group long, text string, norm string")
              for side in (left, right)]
    found = [tuple(r) for r in misspelt.near_texts(*tables, errors).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(g, a, b, d) for g, a in left for h, b in right if g == h and (d := distance(a, b)) <= errors}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, scale):
    con = duckdb.connect()
    for table in ("transitions", "sheet_cells"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{scale}/{table}.parquet'")
    expected = con.sql(misspelt.MISSPELT_SHEET_PEPTIDES_SQL).df()
    actual = jobs.misspelt_sheet_peptides_job(spark, f"{data_dir}/{scale}").toPandas()
    assert len(expected) and diff_tables(actual, expected) == []
