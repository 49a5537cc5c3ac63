"""CSV sources and sink in the instrument-export layout.

Peak areas come as an export with the headers ``Peptide, Protein, Replicate,
Precursor Mz, Precursor Charge, Product Mz, Product Charge, Fragment Ion,
Area`` (any case, outer spaces ignored). A concentration sheet is a wide CSV
with a ``Peptides`` column and one column per dilution.

Both are read as text with a declared layout and then typed: the missing
tokens ``#N/A``, ``N/A``, ``NA``, ``NaN``, ``NULL`` and the empty string become
null; other text in a numeric column fails the cast (ANSI mode), except charges,
where unusable text gives a null charge and so a bare fragment label. The sheet
is turned into the cell table the calibration jobs read, so CSV inputs and
table inputs share one code path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakline.functions.columns import is_missing_token
from peakline.operators.sheets import day_digits, dilution_digits, is_peptide_header

# Export headers (lower case, trimmed) and the column each one fills.
TRANSITION_HEADERS = {
    "peptide": "peptide",
    "protein": "protein",
    "replicate": "replicate",
    "precursor mz": "precursor_mz",
    "precursor charge": "precursor_charge",
    "product mz": "product_mz",
    "product charge": "product_charge",
    "fragment ion": "fragment_ion",
    "area": "area",
}
_DOUBLE_COLUMNS = ("precursor_mz", "product_mz", "area")
_CHARGE_COLUMNS = ("precursor_charge", "product_charge")
# No mode uses this column, so an export may lack it.
_OPTIONAL_HEADERS = ("precursor charge",)


def _text_or_null(c: Column) -> Column:
    return F.when(~is_missing_token(c), F.trim(c))


def with_file_order(df: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in file order, numbered
    without gaps across file splits.

    ``monotonically_increasing_id`` keeps file order but jumps between splits
    (the split number sits in its upper 31 bits, the row within the split in
    the lower 33). Each row's position is its row within the split plus the
    number of rows in earlier splits, taken from a table of one row per split,
    which is small; Spark decides by its size whether to broadcast it.
    """
    low_bits = (1 << 33) - 1
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    split = F.shiftrightunsigned(F.col("_mid"), 33)
    tagged = tagged.withColumn("_split", split).withColumn("_in_split", F.col("_mid").bitwiseAND(low_bits))
    sizes = tagged.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (tagged.join(offsets, "_split")
            .withColumn(name, F.col("_offset") + F.col("_in_split") + 1)
            .drop("_mid", "_split", "_in_split", "_offset"))


def read_transitions_csv(spark: SparkSession, path: str, experiment_id: int = 0) -> DataFrame:
    """Peak-area export as a typed transitions DataFrame.

    ``row_pos`` is the 1-based line number in file order (see
    :func:`with_file_order`); load and acquisition times are the read time,
    since an export carries neither.
    """
    raw = spark.read.csv(path, header=True, escape='"', enforceSchema=False, inferSchema=False)
    by_name = {c.strip().lower(): c for c in raw.columns}
    missing = [h for h in TRANSITION_HEADERS if h not in by_name and h not in _OPTIONAL_HEADERS]
    if missing:
        raise ValueError(f"peak-area export lacks columns: {missing}")
    cols = []
    for header, name in TRANSITION_HEADERS.items():
        c = F.col(f"`{by_name[header]}`") if header in by_name else F.lit(None).cast("string")
        if name in _DOUBLE_COLUMNS:
            cols.append(_text_or_null(c).cast("double").alias(name))
        elif name in _CHARGE_COLUMNS:
            cols.append(_text_or_null(c).try_cast("double").cast("int").alias(name))
        else:
            cols.append(F.when(~is_missing_token(c), c).alias(name))
    now = F.current_timestamp()
    typed = with_file_order(raw.select(*cols), "row_pos")
    return typed.select(
        F.lit(experiment_id).cast("bigint").alias("experiment_id"),
        F.col("row_pos").cast("bigint").alias("row_pos"),
        "peptide", "protein", "replicate", "precursor_mz", "precursor_charge", "product_mz",
        "product_charge", "fragment_ion", "area",
        now.alias("acquired_at"), now.alias("loaded_at"))


def typed_headers(columns: list[str]) -> list[str]:
    """The headers as typed in the file. Spark puts its 0-based position behind
    each header that stands in a file more than once."""
    bare = [c[: -len(str(i))] if c.endswith(str(i)) else None for i, c in enumerate(columns)]
    seen = [b.lower() for b in bare if b is not None]
    return [b if b is not None and seen.count(b.lower()) > 1 else c for b, c in zip(bare, columns)]


def _check_sheet_headers(spark: SparkSession, headers: list[str]) -> None:
    """Raise an error for a sheet that no mode can use."""
    table = spark.createDataFrame([(h,) for h in headers], "header string")
    dilution = dilution_digits("header").isNotNull() | day_digits("header").isNotNull()
    found = table.agg(F.max(is_peptide_header("header")), F.max(dilution)).first()
    for present, what in zip(found, ("peptide", "dilution")):
        if not present:
            raise ValueError(f"concentration sheet has no {what} column; its headers are {headers}")


def read_concentration_sheet_csv(spark: SparkSession, path: str, experiment_id: int = 0
                                 ) -> DataFrame:
    """A wide concentration sheet as cells (experiment_id, sheet_row, sheet_col,
    header, value), the layout the calibration jobs read. Repeated headers keep
    their columns; a sheet without a peptide or a dilution column is an error."""
    raw = spark.read.csv(path, header=True, escape='"', inferSchema=False)
    headers = typed_headers(raw.columns)
    _check_sheet_headers(spark, headers)
    renamed = raw.toDF(*[f"c{i}" for i in range(1, len(headers) + 1)])
    with_row = with_file_order(renamed, "sheet_row").withColumn("sheet_row", F.col("sheet_row").cast("int"))
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("sheet_col"), F.lit(h).alias("header"),
                 F.col(f"c{i}").alias("value"))
        for i, h in enumerate(headers, start=1)]))
    return (with_row.select(F.lit(experiment_id).cast("bigint").alias("experiment_id"),
                            "sheet_row", cells.alias("_cell"))
            .select("experiment_id", "sheet_row", "_cell.sheet_col", "_cell.header", "_cell.value"))


def experiments_for(spark: SparkSession, experiment_id: int, transitions_file: str,
                    sheet_file: str) -> DataFrame:
    """A one-row experiment register for a calibration run from files."""
    return spark.createDataFrame(
        [(experiment_id, "", None, transitions_file, sheet_file, None)],
        "experiment_id bigint, title string, lab string, transitions_file string, "
        "sheet_file string, notes string",
    ).withColumn("submitted_at", F.current_timestamp())
