"""Peak-area exports and concentration sheets of many experiments, as text lines.

Each file lies in a table of its lines (experiment_id, line_no, line). Blank lines are skipped, the
first other line is the header, and double quotes may enclose commas and doubled quotes. Files differ
in column order, header case and missing columns, so every line is read by its own file's header.
Lines that can't be read go to a quarantine with the reason, and never stop another line or file.

Headers are one row per experiment and are broadcast to the lines, so the lines of a very large export
stay where they were read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions.columns import col_, is_missing_token, is_number_text
from peakline.operators.sheets import day_digits, dilution_digits, is_peptide_header
from peakline.session import stage_table
from peakline.sources.csv import TRANSITION_HEADERS
from peakline.sources.tables import TRANSITIONS_SCHEMA

# A field behind its comma: quoted up to the closing quote, or text up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|(?!")[^,]*+)'

UNCLOSED_QUOTE = "unclosed quote"
TOO_MANY_FIELDS = "more fields than the header"
NOT_A_NUMBER = "text in a number column"


@dataclass(frozen=True)
class FileRows:
    """What files hold, and their unreadable lines (experiment_id, line_no, line, reason)."""

    rows: DataFrame
    quarantine: DataFrame


def csv_fields(line: str | Column) -> Column:
    """The fields of a CSV line without their enclosing quotes; null if a quote isn't closed."""
    text = F.concat(F.lit(","), col_(line))
    found = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), F.lit(0))
    quoted = F.transform(found, lambda f: F.when(
        f.startswith(',"'), F.replace(f.substr(F.lit(3), F.char_length(f) - 3), F.lit('""'), F.lit('"')))
        .otherwise(f.substr(F.lit(2), F.char_length(f))))
    return F.when(F.array_join(found, "") == text, quoted)


def _filled(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line").rlike(r"\S"))


def file_headers(lines: DataFrame) -> DataFrame:
    """(experiment_id, header_no, headers): each file's header line; no headers if it is unreadable."""
    filled = _filled(lines)
    first = filled.groupBy("experiment_id").agg(F.min("line_no").alias("line_no"))
    none = F.array().cast("array<string>")
    return (filled.join(F.broadcast(first), ["experiment_id", "line_no"], "left_semi").dropDuplicates(["experiment_id"])
            .select("experiment_id", F.col("line_no").alias("header_no"),
                    F.coalesce(csv_fields("line"), none).alias("headers")))


def _line_fault() -> Column:
    return (F.when(F.col("fields").isNull(), UNCLOSED_QUOTE)
            .when(F.size("fields") > F.size("headers"), TOO_MANY_FIELDS))


def _split(parsed: DataFrame, *columns: str) -> FileRows:
    quarantine = parsed.where(F.col("reason").isNotNull()).select("experiment_id", "line_no", "line", "reason")
    return FileRows(parsed.where(F.col("reason").isNull()).select(*columns), quarantine)


def read_export_files(lines: DataFrame) -> FileRows:
    """Typed peak-area rows of all exports; ``row_pos`` is the line number.

    Columns that a file lacks and missing tokens are null, also in text columns; other text stays as
    typed. Charges drop their fraction. A line with an unclosed quote, more fields than the header or
    text in a number column gives no row. The parsed lines are written once for both results.
    """
    types = {f.name: f.dataType.simpleString() for f in TRANSITIONS_SCHEMA.fields}
    headers = file_headers(lines)
    names = F.transform("headers", lambda h: F.lower(F.trim(h)))
    places = headers.select("experiment_id", "header_no", "headers", *[
        (F.array_position(names, header) - 1).cast("int").alias(f"_at_{name}")
        for header, name in TRANSITION_HEADERS.items()])
    read = (_filled(lines).join(F.broadcast(places), "experiment_id").withColumn("fields", csv_fields("line"))
            .where((F.col("line_no") > F.col("header_no")) | F.col("fields").isNull()))
    texts = {name: F.get("fields", F.col(f"_at_{name}")) for name in TRANSITION_HEADERS.values()}
    read = read.select("experiment_id", "line_no", "line", _line_fault().alias("fault"), *[
        F.when(~is_missing_token(text), text).alias(name) for name, text in texts.items()])
    numbers = {name: F.when(is_number_text(name), F.trim(name).try_cast("double").try_cast(types[name]))
               for name in texts if types[name] != "string"}
    bad_number = F.lit(False)
    for name, number in numbers.items():
        bad_number = bad_number | (F.col(name).isNotNull() & number.isNull())
    parsed = read.select(
        "experiment_id", F.col("line_no").alias("row_pos"), "line_no",
        *[numbers.get(name, F.col(name)).alias(name) for name in texts],
        F.coalesce("fault", F.when(bad_number, NOT_A_NUMBER)).alias("reason"),
        F.when(F.col("fault").isNotNull() | bad_number, F.col("line")).alias("line"))
    return _split(stage_table(parsed, "export-files"), "experiment_id", "row_pos", *texts)


def read_sheet_files(lines: DataFrame) -> FileRows:
    """Cells of all sheets (experiment_id, sheet_row, sheet_col, header, value) as typed.

    Repeated headers stay separate columns; an empty or absent field is null. An unreadable line gives
    no cells but keeps its row number. Rows are numbered by a window over one sheet, which is small.
    """
    in_file = Window.partitionBy("experiment_id").orderBy("line_no")
    read = (_filled(lines).withColumn("sheet_row", F.row_number().over(in_file) - 1)
            .join(file_headers(lines), "experiment_id").withColumn("fields", csv_fields("line"))
            .where((F.col("sheet_row") > 0) | F.col("fields").isNull()))
    parsed = stage_table(read.withColumn("reason", _line_fault()), "sheet-files")
    split = _split(parsed, "experiment_id", "sheet_row", "headers", "fields")
    cells = split.rows.select("experiment_id", "sheet_row", "fields", F.posexplode("headers").alias("_at", "header"))
    value = F.get("fields", F.col("_at"))
    return FileRows(cells.select("experiment_id", "sheet_row", (F.col("_at") + 1).alias("sheet_col"), "header",
                                 F.when(value != "", value).alias("value")), split.quarantine)


def sheet_columns_found(lines: DataFrame) -> DataFrame:
    """Per sheet, whether its headers name peptides, dilutions with a unit (paired mode) and days
    (the other modes)."""
    def any_header(test) -> Column:
        return F.coalesce(F.exists("headers", test), F.lit(False))

    files = lines.select("experiment_id").distinct()
    return files.join(file_headers(lines), "experiment_id", "left").select(
        "experiment_id", any_header(is_peptide_header).alias("has_peptides"),
        any_header(lambda h: dilution_digits(h).isNotNull()).alias("has_dilutions"),
        any_header(lambda h: day_digits(h).isNotNull()).alias("has_days"))


def unusable_sheets(lines: DataFrame) -> DataFrame:
    """(experiment_id, reason): sheets that no mode can use, one row per missing kind of column."""
    reasons = F.array_compact(F.array(
        F.when(~F.col("has_peptides"), F.lit("no peptide column")),
        F.when(~F.col("has_dilutions") & ~F.col("has_days"), F.lit("no dilution column"))))
    return sheet_columns_found(lines).select("experiment_id", F.explode(reasons).alias("reason"))
