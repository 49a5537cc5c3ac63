"""Which proteins the measured peptides speak for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.operators.components import connected_components
from peakline.session import checkpointed, stage_table


def peptide_accessions(transitions: DataFrame) -> DataFrame:
    """Distinct (accession, peptide): a protein text may name several accessions, parted by semicolons."""
    named = transitions.where("peptide is not null and protein is not null").select("peptide", "protein").distinct()
    accession = F.explode(F.transform(F.split("protein", ";"), lambda a: F.trim(a))).alias("accession")
    return named.select(accession, "peptide").where("accession <> ''").distinct()


def _same_peptides(holds: DataFrame) -> DataFrame:
    """(protein_group, accessions, n_peptides): accessions that hold the same peptides.

    Peptide sets are compared by their size and two 64-bit checksums, so that none is gathered in one place.
    """
    prints = holds.groupBy("accession").agg(
        F.count(F.lit(1)).alias("n_peptides"), F.bit_xor(F.xxhash64("peptide")).alias("_xor"),
        F.sum(F.xxhash64("peptide", F.lit(1)).cast("decimal(38,0)")).alias("_sum"))
    return prints.groupBy("n_peptides", "_xor", "_sum").agg(
        F.min("accession").alias("protein_group"), F.sort_array(F.collect_list("accession")).alias("accessions")
    ).drop("_xor", "_sum")


def fewest_groups(holds: DataFrame) -> DataFrame:
    """(protein_group, n_explained): the groups that a greedy choice keeps, given (protein_group, peptide).

    The choice always takes the group with the most peptides not explained yet, the smaller name among equals. A
    group that ranks first at each of its open peptides is taken before any group that shares one with it,
    whatever happens elsewhere. So all such groups are taken at once, which gives the same result in few rounds.
    """
    kept = []
    while not holds.isEmpty():
        counts = holds.groupBy("protein_group").agg(F.count(F.lit(1)).alias("n"))
        rank = F.struct((-F.col("n")).alias("minus_n"), "protein_group")
        first = checkpointed(holds.join(counts, "protein_group").groupBy("peptide").agg(F.min(rank).alias("first"))
                             .select("peptide", "first.protein_group", (-F.col("first.minus_n")).alias("n")))
        taken = checkpointed(first.groupBy("protein_group", "n").agg(F.count(F.lit(1)).alias("n_first"))
                             .where("n_first = n").select("protein_group", F.col("n").alias("n_explained")))
        kept.append(taken)
        explained = first.join(taken, "protein_group", "left_semi").select("peptide")
        holds = checkpointed(holds.join(explained, "peptide", "left_anti"))
    if not kept:
        return holds.select("protein_group", F.lit(0).cast("long").alias("n_explained"))
    out = kept[0]
    for taken in kept[1:]:
        out = out.union(taken)
    return out


def protein_groups(transitions: DataFrame) -> DataFrame:
    """Groups of accessions that the measured peptides can't tell apart, and which of them are needed.

    ``kept`` groups explain all peptides; ``n_explained`` counts the peptides that no group kept earlier holds.
    ``cluster`` names the groups that are linked by shared peptides.
    """
    holds = stage_table(peptide_accessions(transitions), "peptide-accessions")
    groups = stage_table(_same_peptides(holds), "protein-groups")
    of_group = checkpointed(holds.withColumnRenamed("accession", "protein_group")
                            .join(groups, "protein_group", "left_semi"))
    first = of_group.groupBy("peptide").agg(F.min("protein_group").alias("first"))
    clusters = connected_components(of_group.join(first, "peptide").select("protein_group", "first").distinct())
    return (groups.join(clusters.toDF("protein_group", "cluster"), "protein_group", "left")
            .join(fewest_groups(of_group), "protein_group", "left")
            .select("protein_group", "accessions", F.coalesce("cluster", "protein_group").alias("cluster"),
                    "n_peptides", F.col("n_explained").isNotNull().alias("kept"),
                    F.coalesce("n_explained", F.lit(0)).alias("n_explained")))
