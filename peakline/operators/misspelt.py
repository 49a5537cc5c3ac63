"""Sheet peptides with typing errors, matched with the measured peptides that they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.operators.sheets import sheet_peptide_mismatch
from peakline.plans.expected_sql import SHEET_PEPTIDE_MISMATCH_SQL
from peakline.session import stage_table


def near_texts(left: DataFrame, right: DataFrame, max_errors: int) -> DataFrame:
    """(group, left, right, distance): texts of the same group at most ``max_errors`` edits apart.

    Both tables are (group, text, norm); ``norm`` is compared. A left text is cut into one part more than there may be
    errors, so one part is whole in any text near it, moved by no more places than there are errors. A join on the
    group, the length and the part finds these texts without comparing all pairs.
    """
    parts = max_errors + 1
    start = lambda i, length: f"int(floor({length} * ({i}) / {parts}))"
    part = lambda place, length: (
        f"struct({length} as length, i, substring(norm, {place} + 1, {start('i + 1', length)} - {start('i', length)}) as part)")
    numbers = f"sequence(0, {max_errors})"
    own = F.expr(f"transform({numbers}, i -> {part(start('i', 'length(norm)'), 'length(norm)')})")
    moved = F.expr(
        f"array_distinct(flatten(flatten(transform(sequence(greatest(length(norm) - {max_errors}, 0),"
        f" length(norm) + {max_errors}), l -> transform({numbers}, i -> transform(sequence("
        f"greatest({start('i', 'l')} - {max_errors}, 0), {start('i', 'l')} + {max_errors}), p -> {part('p', 'l')}))))))")
    keyed = left.select("group", F.col("text").alias("left"), F.col("norm").alias("left_norm"), F.explode(own).alias("key"))
    others = right.select("group", F.col("text").alias("right"), F.col("norm").alias("right_norm"), F.explode(moved).alias("key"))
    distance = F.levenshtein("left_norm", "right_norm", max_errors)
    return (keyed.join(others, ["group", "key"]).where(distance >= 0)
            .select("group", "left", "right", distance.alias("distance")).distinct())


def misspelt_sheet_peptides(transitions: DataFrame, sheet_cells: DataFrame, max_errors: int = 2) -> DataFrame:
    """Sheet peptides that were never measured beside measured ones missing from the sheet, if a few errors apart.

    Case and outer spaces don't count. ``clear``: neither text has another partner as near or nearer, so the sheet
    can be mended without choosing.
    """
    mismatch = stage_table(sheet_peptide_mismatch(transitions, sheet_cells), "peptide-mismatch")
    texts = mismatch.select(F.col("experiment_id").alias("group"), F.col("peptide").alias("text"),
                            F.lower(F.trim("peptide")).alias("norm"), "side")
    pairs = near_texts(texts.where("side = 'sheet_only'"), texts.where("side = 'measured_only'"), max_errors)

    def as_near(text: str):
        return F.count(F.lit(1)).over(Window.partitionBy("group", text).orderBy("distance"))

    return (pairs.withColumn("_left", as_near("left")).withColumn("_right", as_near("right"))
            .select(F.col("group").alias("experiment_id"), F.col("left").alias("sheet_peptide"),
                    F.col("right").alias("measured_peptide"), "distance",
                    ((F.col("_left") == 1) & (F.col("_right") == 1)).alias("clear")))


# The same by comparing all pairs.
MISSPELT_SHEET_PEPTIDES_SQL = f"""
WITH m AS ({SHEET_PEPTIDE_MISMATCH_SQL}), pairs AS (
  SELECT a.experiment_id, a.peptide AS sheet_peptide, b.peptide AS measured_peptide,
         levenshtein(lower(trim(a.peptide)), lower(trim(b.peptide))) AS distance
  FROM m a JOIN m b ON a.experiment_id = b.experiment_id AND a.side = 'sheet_only' AND b.side = 'measured_only'
)
SELECT experiment_id, sheet_peptide, measured_peptide, distance, NOT EXISTS (
  SELECT 1 FROM pairs q WHERE q.experiment_id = p.experiment_id AND q.distance <= p.distance
  AND (q.sheet_peptide = p.sheet_peptide) <> (q.measured_peptide = p.measured_peptide)) AS clear
FROM pairs p WHERE distance <= 2
"""
