"""Column expressions shared by the calibration operators.

Every helper returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and can be used in
``select``, ``where``, ``groupBy`` and window specifications alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def utc_date(time: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(time: Column) -> Column:
    """The start of a timestamp's UTC hour, also in time zones with half-hour offsets."""
    return F.timestamp_seconds(F.floor(F.unix_micros(time) / F.lit(3_600_000_000)) * 3600)


# Cell texts that a concentration sheet uses for "no value"; compared after
# trimming and upper-casing.
MISSING_TOKENS = ("", "#N/A", "N/A", "NA", "NAN", "NULL")

# A decimal or exponent number, as typed in a sheet cell (after trimming).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Replicate-name tokens read by the single-intensity mode: day number,
# condition and wash type, each taken from its first match in the name.
DAY_PATTERN = r"D(\d+)"
CONDITION_PATTERN = r"(cyto|SDC_Sup)"
WASH_PATTERN = r"_(W{1,2})_"

# Substrings of the first replicate name that mark a condition series.
CONDITION_MARKERS = ("cyto", "SDC_Sup", "W_", "WW_")

# Sheet header of a unit-bearing dilution column (paired mode), matched after
# collapsing white space, ignoring case.
DILUTION_HEADER_PATTERN = r"(?i)^D(\d+)\s*\(ng/mL\)$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = col_(c)
    # NaN sorts above +inf in Spark, so one comparison excludes both.
    return c.isNotNull() & (F.abs(c) < F.lit(INF))


def finite_or_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(finite(c), c)


def nan_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def nullif_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def is_missing_token(text: str | Column) -> Column:
    """True for null cells and for the sheet's 'no value' tokens."""
    text = col_(text)
    return text.isNull() | F.upper(F.trim(text)).isin(*MISSING_TOKENS)


def is_number_text(text: str | Column) -> Column:
    return F.trim(col_(text)).rlike(NUMBER_PATTERN)


def parse_concentration(text: str | Column) -> Column:
    """Sheet cell text as a double: null for missing tokens and for text that is
    not a number (such text is reported separately by the sheet audits)."""
    text = col_(text)
    trimmed = F.trim(text)
    return F.when(~is_missing_token(text) & trimmed.rlike(NUMBER_PATTERN),
                  trimmed.try_cast("double"))


# --- replicate names -------------------------------------------------------

def first_token(rep: str | Column) -> Column:
    """Text before the first underscore, or the whole name."""
    return F.substring_index(col_(rep), "_", 1)


def normalized_replicate(rep: str | Column) -> Column:
    """Prefix ``D`` when the first token is exactly one character long."""
    rep = col_(rep)
    return F.when(F.char_length(first_token(rep)) == 1, F.concat(F.lit("D"), rep)).otherwise(rep)


def replicate_tokens(rep: str | Column) -> Column:
    return F.split(col_(rep), "_", -1)


def dilution_of(rep_norm: str | Column) -> Column:
    """Dilution of a paired run: the first token, or ``D0`` for ``col...`` runs."""
    tok = first_token(rep_norm)
    return F.when(tok.startswith("col"), F.lit("D0")).otherwise(tok)


def order_comp_of(rep_norm: str | Column) -> Column:
    return F.element_at(replicate_tokens(rep_norm), -1)


def rep_partial_of(rep_norm: str | Column) -> Column:
    toks = replicate_tokens(rep_norm)
    return F.array_join(F.slice(toks, 1, F.size(toks) - 1), "_")


def fit_param_grp_of(peptide: str | Column, rep_norm: str | Column) -> Column:
    """Peptide followed by the second and third replicate tokens, where present."""
    toks = replicate_tokens(rep_norm)
    return F.array_join(F.concat(F.array(col_(peptide)), F.slice(toks, 2, 2)), "_")


def day_text_of(rep: str | Column) -> Column:
    return nullif_empty(F.regexp_extract(col_(rep), DAY_PATTERN, 1))


def condition_of(rep: str | Column) -> Column:
    return nullif_empty(F.regexp_extract(col_(rep), CONDITION_PATTERN, 1))


def wash_of(rep: str | Column) -> Column:
    return nullif_empty(F.regexp_extract(col_(rep), WASH_PATTERN, 1))


def has_condition_marker(rep: str | Column) -> Column:
    rep = col_(rep)
    hit = F.lit(False)
    for marker in CONDITION_MARKERS:
        hit = hit | rep.contains(marker)
    return F.coalesce(hit, F.lit(False))


# --- curve labels ----------------------------------------------------------

def charged_fragment(frag: str | Column, charge: str | Column) -> Column:
    """``<fragment>_<z>+``, or the bare fragment when the charge is null."""
    frag, charge = col_(frag), col_(charge)
    return F.when(charge.isNotNull(),
                  F.concat(frag, F.lit("_"), charge.cast("string"), F.lit("+"))).otherwise(frag)


def plot_cat_of(peptide: str | Column, frag: str | Column, charge: str | Column) -> Column:
    """Paired curve label: the charge suffix is applied to the already charged
    fragment name once more, so ``y7`` at charge 1 gives ``PEP_y7_1+_1+``."""
    charge = col_(charge)
    base = F.concat(col_(peptide), F.lit("_"), charged_fragment(frag, charge))
    return F.when(charge.isNotNull(),
                  F.concat(base, F.lit("_"), charge.cast("string"), F.lit("+"))).otherwise(base)


def plot_cat_grp_of(plot_cat: str | Column) -> Column:
    """The label without its last underscore-separated token."""
    toks = F.split(col_(plot_cat), "_", -1)
    return F.array_join(F.slice(toks, 1, F.size(toks) - 1), "_")
