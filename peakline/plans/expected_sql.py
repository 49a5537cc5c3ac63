"""SQL statements of what the calibration jobs return, for checking them.

Each constant is a self-contained query over the tables ``transitions``,
``sheet_cells`` and ``experiments`` (registered as views), written in portable
SQL that DuckDB runs. They state results the brute-force way (full windows,
ranks, unions) and are independent of the Spark plans they check; the test
suite compares both at small scale.
"""

from __future__ import annotations

# Current rows: latest copy of each export line; NaN areas as null.
_CURRENT = """
cur AS (
  SELECT experiment_id, row_pos, peptide, protein, replicate, precursor_mz, precursor_charge,
         product_mz, product_charge, fragment_ion,
         CASE WHEN isnan(area) THEN NULL ELSE area END AS area, acquired_at, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id, row_pos
                                     ORDER BY loaded_at DESC) AS rn_
        FROM transitions) WHERE rn_ = 1
)"""

# Experiments whose current rows hold more than one precursor m/z for some
# (peptide, replicate, fragment).
_PAIRED_EXPERIMENTS = """
paired_exp AS (
  SELECT DISTINCT experiment_id FROM (
    SELECT experiment_id FROM cur
    WHERE peptide IS NOT NULL AND replicate IS NOT NULL AND fragment_ion IS NOT NULL
    GROUP BY experiment_id, peptide, replicate, fragment_ion
    HAVING count(DISTINCT precursor_mz) > 1)
)"""

_SHEET = r"""
pcol AS (
  SELECT experiment_id, min(sheet_col) AS pc FROM sheet_cells
  WHERE lower(trim(header)) = 'peptides' GROUP BY experiment_id
),
peps AS (
  SELECT s.experiment_id, s.sheet_row, s.value AS peptides
  FROM sheet_cells s JOIN pcol p ON s.experiment_id = p.experiment_id AND s.sheet_col = p.pc
),
other_cells AS (
  SELECT s.experiment_id, s.sheet_row, s.sheet_col, s.header, s.value,
         CASE WHEN s.value IS NULL
                   OR upper(trim(s.value)) IN ('', '#N/A', 'N/A', 'NA', 'NAN', 'NULL') THEN NULL
              WHEN regexp_matches(trim(s.value), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   THEN CAST(trim(s.value) AS DOUBLE) END AS conc,
         regexp_extract(regexp_replace(regexp_replace(s.header, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                        '^[Dd]([0-9]+)\s*\([Nn][Gg]/[Mm][Ll]\)$', 1) AS dil_digits,
         regexp_extract(trim(s.header), 'D([0-9]+)', 1) AS day_digits
  FROM sheet_cells s JOIN pcol p ON s.experiment_id = p.experiment_id AND s.sheet_col <> p.pc
),
dil AS (
  SELECT o.experiment_id, o.sheet_row, p.peptides, 'D' || o.dil_digits AS dilution,
         o.conc AS heavy_conc, p.peptides || '_' || 'D' || o.dil_digits AS peptide_dilution_name
  FROM other_cells o LEFT JOIN peps p ON o.experiment_id = p.experiment_id AND o.sheet_row = p.sheet_row
  WHERE o.dil_digits <> ''
),
tp AS (
  SELECT o.experiment_id, o.sheet_row, p.peptides, trim(o.header) AS timepoint,
         CAST(o.day_digits AS INTEGER) AS day, o.conc AS concentration_ng_mL
  FROM other_cells o LEFT JOIN peps p ON o.experiment_id = p.experiment_id AND o.sheet_row = p.sheet_row
  WHERE o.day_digits <> ''
)"""

_RATIOS = """
pr AS (
  SELECT *, CASE WHEN length(split_part(replicate, '_', 1)) = 1 THEN 'D' || replicate
                 ELSE replicate END AS replicate_norm
  FROM cur WHERE peptide IS NOT NULL AND replicate IS NOT NULL AND product_charge IS NOT NULL
                 AND fragment_ion IS NOT NULL
),
ranked AS (
  SELECT *,
    count(area) OVER (PARTITION BY experiment_id, peptide, replicate_norm, product_charge, fragment_ion) AS n_areas,
    row_number() OVER (PARTITION BY experiment_id, peptide, replicate_norm, product_charge, fragment_ion
                       ORDER BY precursor_mz ASC NULLS LAST, row_pos) AS rk
  FROM pr
),
ratios AS (
  SELECT experiment_id, peptide, replicate_norm, product_charge, fragment_ion, area_min, area_max,
         CASE WHEN area_min = 0 THEN CAST('Infinity' AS DOUBLE)
              WHEN area_min IS NULL OR area_max IS NULL THEN NULL
              ELSE area_max / area_min END AS area_ratio
  FROM (SELECT experiment_id, peptide, replicate_norm, product_charge, fragment_ion,
               max(CASE WHEN rk = 1 THEN area END) AS area_min,
               max(CASE WHEN rk = 2 THEN area END) AS area_max
        FROM ranked WHERE n_areas = 2 AND rk <= 2
        GROUP BY experiment_id, peptide, replicate_norm, product_charge, fragment_ion)
)"""

# Paired points: ratios of paired experiments joined to the dilution sheet, with labels.
_PAIRED_POINTS = """
rpts AS (
  SELECT r.*, CASE WHEN starts_with(split_part(r.replicate_norm, '_', 1), 'col') THEN 'D0'
                   ELSE split_part(r.replicate_norm, '_', 1) END AS dilution_run
  FROM ratios r WHERE r.experiment_id IN (SELECT experiment_id FROM paired_exp)
),
pts AS (
  SELECT r.experiment_id, r.peptide, r.replicate_norm AS replicate, r.product_charge,
         r.fragment_ion AS fragment_raw, r.area_ratio, r.area_min, r.area_max,
         r.peptide || '_' || r.dilution_run AS peptide_dilution_name, d.peptides, d.dilution, d.heavy_conc
  FROM rpts r JOIN dil d ON r.experiment_id = d.experiment_id
                        AND r.peptide || '_' || r.dilution_run = d.peptide_dilution_name
  WHERE r.area_ratio IS NOT NULL AND r.area_min IS NOT NULL AND r.area_max IS NOT NULL
    AND d.peptides IS NOT NULL AND d.heavy_conc IS NOT NULL
    AND abs(r.area_ratio) <> CAST('Infinity' AS DOUBLE)
),
lab AS (
  SELECT experiment_id, peptide, replicate, product_charge,
         fragment_raw || '_' || CAST(product_charge AS VARCHAR) || '+' AS fragment_ion, fragment_raw,
         area_ratio, area_min, area_max, peptide_dilution_name, peptides, dilution, heavy_conc,
         peptide || '_' || fragment_raw || '_' || CAST(product_charge AS VARCHAR) || '+_'
           || CAST(product_charge AS VARCHAR) || '+' AS plot_cat,
         peptide || '_' || fragment_raw || '_' || CAST(product_charge AS VARCHAR) || '+' AS plot_cat_grp,
         string_split(replicate, '_')[-1] AS order_comp,
         array_to_string(list_slice(string_split(replicate, '_'), 1,
                                    len(string_split(replicate, '_')) - 1), '_') AS rep_partial,
         array_to_string(list_concat([peptide], list_slice(string_split(replicate, '_'), 2, 3)), '_')
           AS fit_param_grp
  FROM pts
),
rfit_in AS (
  SELECT *, CASE WHEN isfinite(area_ratio) AND isfinite(heavy_conc) THEN area_ratio END AS x_,
            CASE WHEN isfinite(area_ratio) AND isfinite(heavy_conc) THEN heavy_conc END AS y_
  FROM lab
),
rfit AS (
  SELECT experiment_id, peptide, plot_cat, regr_count(y_, x_) AS n_points,
    CASE WHEN regr_count(y_, x_) < 2 THEN NULL WHEN regr_syy(y_, x_) = 0 OR regr_sxx(y_, x_) = 0 THEN 0.0
         ELSE regr_slope(y_, x_) END AS gradient,
    CASE WHEN regr_count(y_, x_) < 2 THEN NULL WHEN regr_syy(y_, x_) = 0 OR regr_sxx(y_, x_) = 0
         THEN regr_avgy(y_, x_) ELSE regr_intercept(y_, x_) END AS intercept,
    CASE WHEN regr_count(y_, x_) < 2 THEN NULL WHEN regr_syy(y_, x_) = 0 THEN 1.0
         WHEN regr_sxx(y_, x_) = 0 THEN 0.0 ELSE regr_r2(y_, x_) END AS r2
  FROM rfit_in GROUP BY experiment_id, peptide, plot_cat
),
fitted AS (
  SELECT l.*, f.r2, f.intercept, f.gradient FROM lab l
  LEFT JOIN rfit f ON l.experiment_id = f.experiment_id AND l.peptide = f.peptide AND l.plot_cat = f.plot_cat
)"""

_RATIO_QC = """
qv AS (
  SELECT experiment_id, peptide, fit_param_grp, 'grad' AS param, gradient AS v FROM fitted
  UNION ALL SELECT experiment_id, peptide, fit_param_grp, 'intercept', intercept FROM fitted
  UNION ALL SELECT experiment_id, peptide, fit_param_grp, 'r2', r2 FROM fitted
),
qf AS (
  SELECT experiment_id, peptide, fit_param_grp, param, CASE WHEN isfinite(v) THEN v END AS v FROM qv
),
qranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id, peptide, fit_param_grp, param
                               ORDER BY v DESC) AS rd,
            row_number() OVER (PARTITION BY experiment_id, peptide, fit_param_grp, param
                               ORDER BY v ASC) AS ra
  FROM qf WHERE v IS NOT NULL
),
qstat AS (
  SELECT g.experiment_id, g.peptide, g.fit_param_grp, g.param,
         avg(f.v) AS mean_, count(f.v) AS n_, stddev_pop(f.v) AS sd_
  FROM (SELECT DISTINCT experiment_id, peptide, fit_param_grp, param FROM qf) g
  LEFT JOIN qf f ON g.experiment_id = f.experiment_id AND g.peptide = f.peptide
                AND g.fit_param_grp = f.fit_param_grp AND g.param = f.param
  GROUP BY g.experiment_id, g.peptide, g.fit_param_grp, g.param
),
qtest AS (
  SELECT experiment_id, peptide, fit_param_grp, param, count(*) AS n_values,
    CASE WHEN count(*) < 2 OR max(v) = min(v) THEN 0.0
         ELSE (max(v) - max(CASE WHEN rd = 2 THEN v END)) / (max(v) - min(v)) END AS q_right,
    CASE WHEN count(*) < 2 OR max(v) = min(v) THEN 0.0
         ELSE (max(CASE WHEN ra = 2 THEN v END) - min(v)) / (max(v) - min(v)) END AS q_left
  FROM qranked GROUP BY experiment_id, peptide, fit_param_grp, param
),
qwide AS (
  SELECT s.experiment_id, s.peptide, s.fit_param_grp,
""" + ",\n".join(
    f"""    max(CASE WHEN s.param = '{p}' THEN s.mean_ END) AS mean_{p},
    max(CASE WHEN s.param = '{p}' AND s.n_ > 1 THEN s.sd_ END) AS stdv_{p},
    max(CASE WHEN s.param = '{p}' AND s.n_ > 1 AND s.mean_ <> 0 THEN s.sd_ / s.mean_ END) AS cov_{p},
    coalesce(max(CASE WHEN s.param = '{p}' THEN t.q_right END), 0.0) AS qtest_{p}"""
    for p in ("grad", "intercept", "r2")) + """
  FROM qstat s LEFT JOIN qtest t ON s.experiment_id = t.experiment_id AND s.peptide = t.peptide
       AND s.fit_param_grp = t.fit_param_grp AND s.param = t.param
  GROUP BY s.experiment_id, s.peptide, s.fit_param_grp
)"""

PAIRED_CALIBRATION_SQL = "WITH " + ",".join(
    [_CURRENT, _PAIRED_EXPERIMENTS, _SHEET, _RATIOS, _PAIRED_POINTS, _RATIO_QC]) + """
SELECT f.experiment_id, f.peptide, f.replicate, f.product_charge, f.fragment_ion, f.area_ratio,
       f.area_min, f.area_max, f.peptide_dilution_name, f.peptides, f.dilution, f.heavy_conc,
       f.plot_cat, f.plot_cat_grp, f.order_comp, f.rep_partial, f.r2, f.intercept, f.gradient,
       f.fit_param_grp, q.mean_grad, q.stdv_grad, q.cov_grad, q.qtest_grad, q.mean_intercept,
       q.stdv_intercept, q.cov_intercept, q.qtest_intercept, q.mean_r2, q.stdv_r2, q.cov_r2, q.qtest_r2
FROM fitted f LEFT JOIN qwide q ON f.experiment_id = q.experiment_id AND f.peptide = q.peptide
     AND f.fit_param_grp = q.fit_param_grp
"""

# --- single-intensity mode -------------------------------------------------------

_PRECURSOR = """
prec AS (
  SELECT experiment_id, peptide, protein, replicate, area,
         nullif(regexp_extract(replicate, 'D([0-9]+)', 1), '') AS day_text,
         nullif(regexp_extract(replicate, '(cyto|SDC_Sup)', 1), '') AS condition,
         nullif(regexp_extract(replicate, '_(W{1,2})_', 1), '') AS wash_type,
         CASE WHEN product_charge IS NULL THEN fragment_ion
              ELSE fragment_ion || '_' || CAST(product_charge AS VARCHAR) || '+' END AS fragment_ion_charged
  FROM cur WHERE fragment_ion = 'precursor'
)"""

_POOLED = """
labelled AS (
  SELECT experiment_id,
         bool_or(day_text IS NOT NULL AND condition IS NOT NULL AND wash_type IS NOT NULL) AS ok_
  FROM prec GROUP BY experiment_id
),
prec2 AS (
  SELECT p.experiment_id, p.peptide, p.protein, p.replicate, p.area, p.day_text,
         CASE WHEN l.ok_ THEN p.condition ELSE 'all' END AS condition,
         CASE WHEN l.ok_ THEN p.wash_type ELSE 'all' END AS wash_type, p.fragment_ion_charged
  FROM prec p JOIN labelled l ON p.experiment_id = l.experiment_id
)"""


def _intensity_tail(rows: str) -> str:
    return f"""
cells AS (
  SELECT experiment_id, peptide, protein, day_text, CAST(day_text AS INTEGER) AS day, condition,
         wash_type, fragment_ion_charged, avg(area) AS area_mean, stddev_samp(area) AS area_std,
         count(area) AS area_count, coalesce(sum(area), 0.0) AS area_sum
  FROM {rows}
  WHERE peptide IS NOT NULL AND protein IS NOT NULL AND day_text IS NOT NULL
    AND condition IS NOT NULL AND wash_type IS NOT NULL
  GROUP BY experiment_id, peptide, protein, day_text, condition, wash_type, fragment_ion_charged
),
ipts AS (
  SELECT c.*, t.concentration_ng_mL,
         c.peptide || '_' || c.condition || '_' || c.fragment_ion_charged AS regression_category
  FROM cells c JOIN tp t ON c.experiment_id = t.experiment_id AND c.peptide = t.peptides
                        AND c.day = t.day
  WHERE t.concentration_ng_mL IS NOT NULL
),
ifit_in AS (
  SELECT *, CASE WHEN isfinite(concentration_ng_mL) AND isfinite(area_mean) THEN concentration_ng_mL END AS x_,
            CASE WHEN isfinite(concentration_ng_mL) AND isfinite(area_mean) THEN area_mean END AS y_
  FROM ipts
),
ifit AS (
  SELECT experiment_id, peptide, regression_category, regr_count(y_, x_) AS n_points,
    CASE WHEN regr_count(y_, x_) < 2 THEN NULL WHEN regr_syy(y_, x_) = 0 OR regr_sxx(y_, x_) = 0 THEN 0.0
         ELSE regr_slope(y_, x_) END AS slope,
    CASE WHEN regr_count(y_, x_) < 2 THEN NULL WHEN regr_syy(y_, x_) = 0 OR regr_sxx(y_, x_) = 0
         THEN regr_avgy(y_, x_) ELSE regr_intercept(y_, x_) END AS intercept,
    CASE WHEN regr_count(y_, x_) < 2 THEN NULL WHEN regr_syy(y_, x_) = 0 THEN 1.0
         WHEN regr_sxx(y_, x_) = 0 THEN 0.0 ELSE regr_r2(y_, x_) END AS r2
  FROM ifit_in GROUP BY experiment_id, peptide, regression_category
),
ifitted AS (
  SELECT p.*, f.r2, f.intercept, f.slope FROM ipts p
  LEFT JOIN ifit f ON p.experiment_id = f.experiment_id AND p.peptide = f.peptide
                   AND p.regression_category = f.regression_category
),
iqc AS (
  SELECT experiment_id, peptide, regression_category,
""" + ",\n".join(
        f"""    avg(CASE WHEN isfinite({c}) THEN {c} END) AS mean_{c},
    stddev_pop(CASE WHEN isfinite({c}) THEN {c} END) AS std_{c},
    CASE WHEN avg(CASE WHEN isfinite({c}) THEN {c} END) <> 0
         THEN stddev_pop(CASE WHEN isfinite({c}) THEN {c} END)
              / avg(CASE WHEN isfinite({c}) THEN {c} END) END AS cv_{c}"""
        for c in ("r2", "slope", "intercept")) + """
  FROM ifitted GROUP BY experiment_id, peptide, regression_category
)
SELECT f.experiment_id, f.peptide, f.protein, f.day, f.condition, f.wash_type, f.fragment_ion_charged,
       f.area_mean, f.area_std, f.area_count, f.area_sum, f.concentration_ng_mL, f.regression_category,
       f.r2, f.intercept, f.slope, q.mean_r2, q.std_r2, q.cv_r2, q.mean_slope, q.std_slope,
       q.cv_slope, q.mean_intercept, q.std_intercept, q.cv_intercept
FROM ifitted f JOIN iqc q ON f.experiment_id = q.experiment_id AND f.peptide = q.peptide
     AND f.regression_category = q.regression_category
"""


INTENSITY_CALIBRATION_SQL = ("WITH " + ",".join([_CURRENT, _SHEET, _PRECURSOR]) + ","
                             + _intensity_tail("prec"))

BASIC_CALIBRATION_SQL = ("WITH " + ",".join([_CURRENT, _SHEET, _PRECURSOR, _POOLED]) + ","
                         + _intensity_tail("prec2"))


# --- reports over the input tables -------------------------------------------------


DEDUPE_TRANSITION_LOADS_SQL = """
SELECT l.experiment_id, l.rows_loaded, l.lines, d.distinct_rows,
       l.rows_loaded - d.distinct_rows AS exact_copies, d.distinct_rows - l.lines AS reexports,
       l.max_reexport_delay_s
FROM (SELECT experiment_id, CAST(sum(n) AS BIGINT) AS rows_loaded, count(*) AS lines,
             CAST(coalesce(max((epoch_us(last_) - epoch_us(first_)) // 1000000), 0) AS BIGINT)
               AS max_reexport_delay_s
      FROM (SELECT experiment_id, row_pos, count(*) AS n, min(loaded_at) AS first_,
                   max(loaded_at) AS last_
            FROM transitions GROUP BY experiment_id, row_pos)
      GROUP BY experiment_id) l
JOIN (SELECT experiment_id, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM transitions) GROUP BY experiment_id) d
  ON l.experiment_id = d.experiment_id
"""

MISSING_AREA_SUMMARY_SQL = ("WITH " + _CURRENT.replace(
        "CASE WHEN isnan(area) THEN NULL ELSE area END AS area", "area") + """
SELECT experiment_id, fragment_ion, count(*) AS n_rows,
       CAST(sum(CASE WHEN area IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_area,
       CAST(sum(CASE WHEN isnan(area) THEN 1 ELSE 0 END) AS BIGINT) AS nan_area,
       CAST(sum(CASE WHEN area = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_area,
       count(*) - CAST(sum(CASE WHEN area IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         - CAST(sum(CASE WHEN isnan(area) THEN 1 ELSE 0 END) AS BIGINT)
         - CAST(sum(CASE WHEN area = 0 THEN 1 ELSE 0 END) AS BIGINT) AS ok_area
FROM cur GROUP BY experiment_id, fragment_ion
""")

DETECT_CONDITIONS_SQL = """
SELECT t.experiment_id, min(t.replicate) AS first_replicate,
       coalesce(min(t.replicate) LIKE '%cyto%' OR min(t.replicate) LIKE '%SDC\\_Sup%' ESCAPE '\\'
                OR min(t.replicate) LIKE '%W\\_%' ESCAPE '\\'
                OR min(t.replicate) LIKE '%WW\\_%' ESCAPE '\\', false) AS has_conditions
FROM transitions t
JOIN (SELECT experiment_id, min(row_pos) AS p FROM transitions GROUP BY experiment_id) m
  ON t.experiment_id = m.experiment_id AND t.row_pos = m.p
GROUP BY t.experiment_id
"""

DETECT_ISOTOPE_PAIRS_SQL = ("WITH " + _CURRENT + """
SELECT experiment_id, bool_or(peptide IS NOT NULL AND replicate IS NOT NULL
                              AND fragment_ion IS NOT NULL AND n_mz > 1) AS has_pairs
FROM (SELECT experiment_id, peptide, replicate, fragment_ion,
             count(DISTINCT precursor_mz) AS n_mz
      FROM cur GROUP BY experiment_id, peptide, replicate, fragment_ion)
GROUP BY experiment_id
""")

PAIR_SIZE_HISTOGRAM_SQL = ("WITH " + _CURRENT + "," + _RATIOS + """
SELECT experiment_id, pair_size, count(*) AS groups
FROM (SELECT experiment_id, count(area) AS pair_size FROM pr
      GROUP BY experiment_id, peptide, replicate_norm, product_charge, fragment_ion)
GROUP BY experiment_id, pair_size
""")

ISOTOPE_AREA_RATIOS_SQL = ("WITH " + _CURRENT + "," + _RATIOS + """
SELECT experiment_id, peptide, replicate_norm, product_charge, fragment_ion, area_min, area_max,
       area_ratio FROM ratios
""")

UNPIVOT_DILUTIONS_SQL = ("WITH " + _SHEET + """
SELECT experiment_id, sheet_row, peptides, dilution, heavy_conc, peptide_dilution_name FROM dil
""")

UNPIVOT_TIMEPOINTS_SQL = ("WITH " + _SHEET + """
SELECT experiment_id, sheet_row, peptides, timepoint, day, concentration_ng_mL FROM tp
""")

LATE_LOAD_REPORT_SQL = """
SELECT experiment_id, replicate, count(*) AS n_rows, min(acquired_at) AS acquired_at,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       (epoch_us(min(loaded_at)) - epoch_us(min(acquired_at))) / 3600000000.0 AS delay_hours,
       (epoch_us(min(loaded_at)) - epoch_us(min(acquired_at))) / 3600000000.0 > 24 AS late
FROM transitions WHERE replicate IS NOT NULL GROUP BY experiment_id, replicate
"""

SHEET_HEADER_AUDIT_SQL = r"""
WITH pcol AS (
  SELECT experiment_id, min(sheet_col) AS pc FROM sheet_cells
  WHERE lower(trim(header)) = 'peptides' GROUP BY experiment_id
),
cols AS (
  SELECT experiment_id, sheet_col, arg_min(header, sheet_row) AS header, count(*) AS n_cells,
         CAST(sum(CASE WHEN value IS NULL OR upper(trim(value)) IN ('', '#N/A', 'N/A', 'NA', 'NAN', 'NULL')
                       THEN 1 ELSE 0 END) AS BIGINT) AS missing,
         CAST(sum(CASE WHEN value IS NULL OR upper(trim(value)) IN ('', '#N/A', 'N/A', 'NA', 'NAN', 'NULL')
                       THEN 0
                       WHEN regexp_matches(trim(value), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN 0 ELSE 1 END) AS BIGINT) AS non_numeric
  FROM sheet_cells GROUP BY experiment_id, sheet_col
)
SELECT c.experiment_id, c.sheet_col, c.header,
       CASE WHEN c.sheet_col = p.pc THEN 'peptide'
            WHEN regexp_matches(regexp_replace(regexp_replace(c.header, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                                '^[Dd][0-9]+\s*\([Nn][Gg]/[Mm][Ll]\)$') THEN 'dilution'
            WHEN regexp_matches(trim(c.header), 'D[0-9]+') THEN 'day'
            ELSE 'ignored' END AS role,
       c.n_cells, c.missing, c.non_numeric
FROM cols c LEFT JOIN pcol p ON c.experiment_id = p.experiment_id
"""


# --- building blocks and reports ---------------------------------------------------------

_UNGATED_POINTS = _PAIRED_POINTS.replace(
    "FROM ratios r WHERE r.experiment_id IN (SELECT experiment_id FROM paired_exp)", "FROM ratios r")

_NORM = ("CASE WHEN length(split_part(replicate, '_', 1)) = 1 THEN 'D' || replicate "
         "ELSE replicate END")
_CHARGED = ("CASE WHEN product_charge IS NULL THEN fragment_ion "
            "ELSE fragment_ion || '_' || CAST(product_charge AS VARCHAR) || '+' END")
_PLOT_CAT = ("CASE WHEN product_charge IS NULL THEN peptide || '_' || fragment_ion "
             "ELSE peptide || '_' || fragment_ion || '_' || CAST(product_charge AS VARCHAR) || '+_' "
             "|| CAST(product_charge AS VARCHAR) || '+' END")

_QC_GATED = "WITH " + ",".join([_CURRENT, _PAIRED_EXPERIMENTS, _SHEET, _RATIOS, _PAIRED_POINTS,
                                 _RATIO_QC])
_FITS_UNGATED = "WITH " + ",".join([_CURRENT, _SHEET, _RATIOS, _UNGATED_POINTS])
_INTENSITY = "WITH " + ",".join([_CURRENT, _SHEET, _PRECURSOR]) + "," + _intensity_tail("prec").split(
    "\nSELECT f.experiment_id")[0]


NORMALIZE_REPLICATES_SQL = f"""
SELECT DISTINCT experiment_id, replicate, {_NORM} AS replicate_norm
FROM transitions WHERE replicate IS NOT NULL
"""

ANNOTATE_CONDITIONS_SQL = """
SELECT DISTINCT experiment_id, replicate,
       TRY_CAST(nullif(regexp_extract(replicate, 'D([0-9]+)', 1), '') AS INTEGER) AS day,
       nullif(regexp_extract(replicate, '(cyto|SDC_Sup)', 1), '') AS condition,
       nullif(regexp_extract(replicate, '_(W{1,2})_', 1), '') AS wash_type
FROM transitions WHERE replicate IS NOT NULL
"""

ANNOTATE_DILUTION_RUNS_SQL = f"""
WITH r AS (SELECT DISTINCT experiment_id, peptide, replicate, {_NORM} AS replicate_norm
           FROM transitions WHERE peptide IS NOT NULL AND replicate IS NOT NULL),
t AS (SELECT *, string_split(replicate_norm, '_') AS toks FROM r)
SELECT experiment_id, peptide, replicate, replicate_norm,
       CASE WHEN starts_with(toks[1], 'col') THEN 'D0' ELSE toks[1] END AS dilution,
       peptide || '_' || CASE WHEN starts_with(toks[1], 'col') THEN 'D0' ELSE toks[1] END
         AS peptide_dilution_name,
       toks[-1] AS order_comp,
       array_to_string(list_slice(toks, 1, len(toks) - 1), '_') AS rep_partial,
       array_to_string(list_concat([peptide], list_slice(toks, 2, 3)), '_') AS fit_param_grp
FROM t
"""

LABEL_CURVES_SQL = f"""
WITH f AS (SELECT DISTINCT experiment_id, peptide, fragment_ion, product_charge FROM transitions
           WHERE peptide IS NOT NULL AND fragment_ion IS NOT NULL)
SELECT experiment_id, peptide, fragment_ion, product_charge, {_CHARGED} AS fragment_ion_charged,
       {_PLOT_CAT} AS plot_cat,
       array_to_string(list_slice(string_split({_PLOT_CAT}, '_'), 1,
                                  len(string_split({_PLOT_CAT}, '_')) - 1), '_') AS plot_cat_grp,
       {_CHARGED} AS single_label
FROM f
"""

FILTER_PRECURSOR_IONS_SQL = ("WITH " + _CURRENT + """
SELECT experiment_id, row_pos, peptide, protein, replicate, product_charge, area
FROM cur WHERE fragment_ion = 'precursor'
""")

FILTER_COMPLETE_PAIRS_SQL = ("WITH " + _CURRENT + "," + _RATIOS + """
SELECT experiment_id, row_pos, peptide, replicate_norm, product_charge, fragment_ion,
       precursor_mz, area
FROM ranked WHERE n_areas = 2
""")

INCOMPLETE_ISOTOPE_PAIRS_SQL = ("WITH " + _CURRENT + "," + _PAIRED_EXPERIMENTS + "," + _RATIOS + """
SELECT experiment_id, peptide, replicate_norm, product_charge, fragment_ion, count(*) AS n_rows,
       count(area) AS n_areas, count(DISTINCT precursor_mz) AS n_mz
FROM pr WHERE experiment_id IN (SELECT experiment_id FROM paired_exp)
GROUP BY experiment_id, peptide, replicate_norm, product_charge, fragment_ion
HAVING count(area) <> 2
""")

AGGREGATE_INTENSITIES_SQL = (_INTENSITY + """
SELECT experiment_id, peptide, protein, day, condition, wash_type, fragment_ion_charged,
       area_mean, area_std, area_count, area_sum
FROM cells
""")

JOIN_INTENSITY_CONCENTRATIONS_SQL = (_INTENSITY + """
SELECT experiment_id, peptide, protein, day, condition, wash_type, fragment_ion_charged,
       area_mean, area_std, area_count, area_sum, concentration_ng_mL
FROM ipts
""")

FIT_INTENSITY_CURVES_SQL = (_INTENSITY + """
SELECT experiment_id, peptide, regression_category, n_points, slope, intercept, r2 FROM ifit
""")

INTENSITY_FIT_QC_SQL = (_INTENSITY + """
SELECT experiment_id, peptide, regression_category, mean_r2, std_r2, cv_r2, mean_slope, std_slope,
       cv_slope, mean_intercept, std_intercept, cv_intercept
FROM iqc
""")

JOIN_RATIO_CONCENTRATIONS_SQL = (_FITS_UNGATED + """
SELECT experiment_id, peptide, replicate AS replicate_norm, product_charge,
       fragment_raw AS fragment_ion, area_ratio, area_min, area_max, dilution, heavy_conc, peptides
FROM pts
""")

FIT_RATIO_CURVES_SQL = (_FITS_UNGATED + """
SELECT experiment_id, peptide, plot_cat, n_points, gradient, intercept, r2 FROM rfit
""")

RATIO_FIT_QC_SQL = (_QC_GATED + """
SELECT * FROM qwide
""")

DIXON_Q_SQL = (_QC_GATED + """
SELECT g.experiment_id, g.peptide, g.fit_param_grp, coalesce(t.n_values, 0) AS n_values,
       coalesce(t.q_right, 0.0) AS q_right, coalesce(t.q_left, 0.0) AS q_left
FROM (SELECT DISTINCT experiment_id, peptide, fit_param_grp FROM fitted) g
LEFT JOIN qtest t ON g.experiment_id = t.experiment_id AND g.peptide = t.peptide
     AND g.fit_param_grp = t.fit_param_grp AND t.param = 'grad'
""")

BACK_CALCULATED_CONCENTRATIONS_SQL = (_QC_GATED + """
SELECT experiment_id, peptide, replicate, plot_cat, dilution, area_ratio, heavy_conc,
       gradient * area_ratio + intercept AS predicted_conc,
       CASE WHEN heavy_conc <> 0 THEN (gradient * area_ratio + intercept - heavy_conc) / heavy_conc END
         AS rel_error
FROM fitted WHERE gradient IS NOT NULL
""")

PEPTIDE_LLOQ_SQL = (_QC_GATED + """,
lvl AS (
  SELECT experiment_id, peptide, plot_cat, dilution, heavy_conc,
         avg(gradient * area_ratio + intercept) AS mean_pred
  FROM fitted WHERE gradient IS NOT NULL
  GROUP BY experiment_id, peptide, plot_cat, dilution, heavy_conc
),
assessed AS (
  SELECT *, coalesce(abs(rel_error) <= 0.2, false) AS passes FROM (
    SELECT *, CASE WHEN heavy_conc > 0 THEN (mean_pred - heavy_conc) / heavy_conc END AS rel_error
    FROM lvl)
),
first_pass AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, peptide, plot_cat
                                 ORDER BY heavy_conc, dilution) AS rk
    FROM assessed WHERE passes)
  WHERE rk = 1
),
curves AS (
  SELECT experiment_id, peptide, plot_cat, count(*) AS n_levels,
         count(*) FILTER (WHERE passes) AS n_passing_levels
  FROM assessed GROUP BY experiment_id, peptide, plot_cat
)
SELECT c.experiment_id, c.peptide, c.plot_cat, c.n_levels, c.n_passing_levels,
       f.heavy_conc AS lloq_conc, f.dilution AS lloq_dilution, f.rel_error AS lloq_rel_error
FROM curves c LEFT JOIN first_pass f
  ON c.experiment_id = f.experiment_id AND c.peptide = f.peptide AND c.plot_cat = f.plot_cat
""")

CURVE_LINEARITY_CHECK_SQL = (_QC_GATED + """,
lvl AS (
  SELECT experiment_id, peptide, plot_cat, dilution, heavy_conc,
         avg(heavy_conc - (gradient * area_ratio + intercept)) AS mean_resid
  FROM fitted WHERE gradient IS NOT NULL
  GROUP BY experiment_id, peptide, plot_cat, dilution, heavy_conc
),
signed AS (
  SELECT *, CASE WHEN NOT isfinite(mean_resid) THEN NULL
                 WHEN mean_resid > 1e-9 * greatest(1.0, abs(heavy_conc)) THEN 1
                 WHEN mean_resid < -1e-9 * greatest(1.0, abs(heavy_conc)) THEN -1 END AS sgn
  FROM lvl
),
starts AS (
  SELECT *, CASE WHEN lag(sgn) OVER (PARTITION BY experiment_id, peptide, plot_cat
                                     ORDER BY heavy_conc, dilution) = sgn THEN 0 ELSE 1 END AS new_run
  FROM signed WHERE sgn IS NOT NULL
),
runs AS (
  SELECT experiment_id, peptide, plot_cat, count(*) FILTER (WHERE sgn > 0) AS n_above,
         count(*) FILTER (WHERE sgn < 0) AS n_below, sum(new_run) AS n_runs
  FROM starts GROUP BY experiment_id, peptide, plot_cat
),
spread AS (
  SELECT experiment_id, peptide, plot_cat, count(*) AS n_levels,
         max(CASE WHEN heavy_conc > 0 THEN abs(mean_resid) / heavy_conc END) AS max_rel_level_residual
  FROM lvl GROUP BY experiment_id, peptide, plot_cat
),
moments AS (
  SELECT s.experiment_id, s.peptide, s.plot_cat, s.n_levels, s.max_rel_level_residual,
         coalesce(r.n_above, 0) AS n_above, coalesce(r.n_below, 0) AS n_below,
         coalesce(r.n_runs, 0) AS n_runs,
         CASE WHEN r.n_above > 0 AND r.n_below > 0
              THEN 2.0 * r.n_above * r.n_below / (r.n_above + r.n_below) + 1 END AS expected_runs,
         (r.n_above + r.n_below) AS n
  FROM spread s LEFT JOIN runs r
    ON s.experiment_id = r.experiment_id AND s.peptide = r.peptide AND s.plot_cat = r.plot_cat
),
scored AS (
  SELECT *, CASE WHEN (expected_runs - 1) * (expected_runs - 2) / (n - 1) > 0
                 THEN (n_runs - expected_runs) / sqrt((expected_runs - 1) * (expected_runs - 2) / (n - 1))
            END AS runs_z
  FROM moments
)
SELECT experiment_id, peptide, plot_cat, n_levels, n_above, n_below, n_runs, expected_runs, runs_z,
       coalesce(runs_z < -1.645, false) AS curvature_suspected, max_rel_level_residual
FROM scored
""")

REPLICATE_CV_BY_LEVEL_SQL = (_QC_GATED + """
SELECT experiment_id, peptide, plot_cat, dilution, min(heavy_conc) AS heavy_conc, count(*) AS n,
       avg(area_ratio) AS mean_ratio, stddev_samp(area_ratio) AS sd_ratio,
       CASE WHEN avg(area_ratio) <> 0 THEN stddev_samp(area_ratio) / avg(area_ratio) END AS cv_ratio
FROM fitted GROUP BY experiment_id, peptide, plot_cat, dilution
""")

PEPTIDE_BEST_FRAGMENT_SQL = (_FITS_UNGATED + """
SELECT experiment_id, peptide, plot_cat, r2, gradient, intercept, n_points, n_curves FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id, peptide
                               ORDER BY r2 DESC, n_points DESC, plot_cat) AS rk,
         count(*) OVER (PARTITION BY experiment_id, peptide) AS n_curves
  FROM rfit WHERE r2 IS NOT NULL)
WHERE rk = 1
""")

PROFILE_DATASET_SQL = ("WITH " + _CURRENT + """,
sizes AS (SELECT experiment_id, count(*) AS n_rows, count(DISTINCT peptide) AS n_peptides,
                 count(DISTINCT replicate) AS n_replicates FROM cur GROUP BY experiment_id),
pairs AS (SELECT experiment_id, bool_or(n_mz > 1) AS has_pairs FROM (
            SELECT experiment_id, peptide, replicate, fragment_ion,
                   count(DISTINCT precursor_mz) AS n_mz FROM cur
            WHERE peptide IS NOT NULL AND replicate IS NOT NULL AND fragment_ion IS NOT NULL
            GROUP BY ALL) GROUP BY experiment_id),
firsts AS (SELECT t.experiment_id, min(t.replicate) AS r FROM cur t
           JOIN (SELECT experiment_id, min(row_pos) AS p FROM cur GROUP BY experiment_id) m
             ON t.experiment_id = m.experiment_id AND t.row_pos = m.p GROUP BY t.experiment_id),
heads AS (SELECT experiment_id, count(DISTINCT header) AS n FROM sheet_cells
          WHERE starts_with(header, 'D') GROUP BY experiment_id)
SELECT s.experiment_id, s.n_rows, s.n_peptides, s.n_replicates,
       coalesce(h.n, 0) AS n_dilution_headers, coalesce(p.has_pairs, false) AS has_pairs,
       coalesce(contains(f.r, 'cyto') OR contains(f.r, 'SDC_Sup') OR contains(f.r, 'W_'), false)
         AS has_conditions,
       CASE WHEN coalesce(p.has_pairs, false) THEN 'paired_ratio'
            WHEN coalesce(contains(f.r, 'cyto') OR contains(f.r, 'SDC_Sup') OR contains(f.r, 'W_'), false)
              THEN 'single_intensity' ELSE 'single_basic' END AS mode
FROM sizes s LEFT JOIN pairs p ON s.experiment_id = p.experiment_id
LEFT JOIN firsts f ON s.experiment_id = f.experiment_id
LEFT JOIN heads h ON s.experiment_id = h.experiment_id
""")

LAB_MONTHLY_THROUGHPUT_SQL = ("WITH " + _CURRENT + """,
e AS (SELECT experiment_id, lab, CAST(date_trunc('month', submitted_at) AS DATE) AS month FROM experiments),
base AS (SELECT lab, month, count(*) AS experiments FROM e GROUP BY lab, month),
c AS (SELECT e.lab, e.month, count(*) AS lines, count(DISTINCT cur.peptide) AS peptides,
             count(DISTINCT CASE WHEN cur.replicate IS NOT NULL
                                 THEN CAST(cur.experiment_id AS VARCHAR) || '|' || cur.replicate END) AS runs
      FROM cur JOIN e ON cur.experiment_id = e.experiment_id GROUP BY e.lab, e.month)
SELECT b.lab, b.month, b.experiments, coalesce(c.lines, 0) AS lines,
       coalesce(c.peptides, 0) AS peptides, coalesce(c.runs, 0) AS runs
FROM base b LEFT JOIN c ON b.lab IS NOT DISTINCT FROM c.lab AND b.month = c.month
""")

SPIKE_IN_STANDARD_TREND_SQL = ("WITH " + _CURRENT + """,
std AS (SELECT peptide FROM (SELECT peptide, count(DISTINCT experiment_id) AS n FROM transitions
        WHERE peptide IS NOT NULL GROUP BY peptide) ORDER BY n DESC, peptide LIMIT 1),
rows_ AS (SELECT * FROM cur WHERE peptide = (SELECT peptide FROM std)),
low AS (SELECT experiment_id, min(precursor_mz) AS lo FROM rows_ GROUP BY experiment_id)
SELECT r.experiment_id, r.replicate, min(r.acquired_at) AS acquired_at, count(*) AS n_rows,
       count(CASE WHEN isfinite(r.area) THEN 1 END) AS n_areas,
       coalesce(sum(CASE WHEN isfinite(r.area) THEN r.area END), 0.0) AS total_area,
       coalesce(sum(CASE WHEN isfinite(r.area) AND r.precursor_mz = l.lo THEN r.area END), 0.0)
         AS light_area
FROM rows_ r JOIN low l ON r.experiment_id = l.experiment_id
WHERE r.replicate IS NOT NULL GROUP BY r.experiment_id, r.replicate
""")

DUPLICATE_SHEET_ROWS_SQL = (_SHEET.join(["WITH ", ""]) + """,
dup AS (SELECT experiment_id, peptides, count(*) AS n_rows FROM peps WHERE peptides IS NOT NULL
        GROUP BY experiment_id, peptides HAVING count(*) >= 2),
vals AS (SELECT p.experiment_id, p.peptides, o.sheet_col,
                count(DISTINCT coalesce('v' || o.value, 'null')) AS variants
         FROM peps p JOIN other_cells o ON p.experiment_id = o.experiment_id AND p.sheet_row = o.sheet_row
         WHERE p.peptides IS NOT NULL GROUP BY p.experiment_id, p.peptides, o.sheet_col)
SELECT d.experiment_id, d.peptides AS peptide, d.n_rows,
       coalesce(max(v.variants) <= 1, true) AS identical
FROM dup d LEFT JOIN vals v ON d.experiment_id = v.experiment_id AND d.peptides = v.peptides
GROUP BY d.experiment_id, d.peptides, d.n_rows
""")


CALIBRATION_RESIDUALS_SQL = ("SELECT experiment_id, peptide, regression_category, day, wash_type, "
    "concentration_ng_mL, area_mean, slope * concentration_ng_mL + intercept AS fitted_area, "
    "area_mean - (slope * concentration_ng_mL + intercept) AS residual, "
    "CASE WHEN slope <> 0 THEN (area_mean - intercept) / slope END AS back_conc "
    "FROM (" + INTENSITY_CALIBRATION_SQL + ") WHERE slope IS NOT NULL")

PROTEIN_CURVE_SUMMARY_SQL = ("SELECT experiment_id, protein, count(DISTINCT peptide) AS n_peptides, "
    "count(*) AS n_curves, count(r2) AS n_fitted, avg(r2) AS mean_r2, min(r2) AS min_r2 FROM ("
    "SELECT DISTINCT experiment_id, protein, peptide, regression_category, r2 FROM ("
    + INTENSITY_CALIBRATION_SQL + ")) GROUP BY experiment_id, protein")

EXPERIMENT_INVENTORY_SQL = ("WITH " + _CURRENT + """,
sizes AS (SELECT experiment_id, count(*) AS n_rows, count(DISTINCT replicate) AS n_replicates,
                 count(DISTINCT peptide) AS n_peptides, min(acquired_at) AS first_acquired_at,
                 max(acquired_at) AS last_acquired_at, max(loaded_at) AS last_loaded_at
          FROM cur GROUP BY experiment_id),
pairs AS (SELECT experiment_id, bool_or(n_mz > 1) AS has_pairs FROM (
            SELECT experiment_id, peptide, replicate, fragment_ion,
                   count(DISTINCT precursor_mz) AS n_mz FROM cur
            WHERE peptide IS NOT NULL AND replicate IS NOT NULL AND fragment_ion IS NOT NULL
            GROUP BY ALL) GROUP BY experiment_id),
firsts AS (SELECT t.experiment_id, min(t.replicate) AS r FROM cur t
           JOIN (SELECT experiment_id, min(row_pos) AS p FROM cur GROUP BY experiment_id) m
             ON t.experiment_id = m.experiment_id AND t.row_pos = m.p GROUP BY t.experiment_id)
SELECT e.experiment_id, e.lab, e.submitted_at, coalesce(s.n_rows, 0) AS n_rows,
       coalesce(s.n_replicates, 0) AS n_replicates, coalesce(s.n_peptides, 0) AS n_peptides,
       s.first_acquired_at, s.last_acquired_at, s.last_loaded_at,
       e.experiment_id IN (SELECT experiment_id FROM sheet_cells) AS has_sheet,
       CASE WHEN coalesce(p.has_pairs, false) THEN 'paired_ratio'
            WHEN coalesce(contains(f.r, 'cyto') OR contains(f.r, 'SDC_Sup') OR contains(f.r, 'W_'), false)
              THEN 'single_intensity' ELSE 'single_basic' END AS mode
FROM experiments e LEFT JOIN sizes s ON e.experiment_id = s.experiment_id
LEFT JOIN pairs p ON e.experiment_id = p.experiment_id
LEFT JOIN firsts f ON e.experiment_id = f.experiment_id
""")

REPLICATE_NAME_AUDIT_SQL = ("WITH " + _CURRENT + f""",
r AS (SELECT experiment_id, replicate, count(*) AS n_rows FROM cur WHERE replicate IS NOT NULL
      GROUP BY experiment_id, replicate),
n AS (SELECT *, {_NORM} AS norm,
             TRY_CAST(nullif(regexp_extract(replicate, 'D([0-9]+)', 1), '') AS INTEGER) AS day,
             nullif(regexp_extract(replicate, '(cyto|SDC_Sup)', 1), '') AS condition,
             nullif(regexp_extract(replicate, '_(W{{1,2}})_', 1), '') AS wash_type FROM r)
SELECT experiment_id, replicate, n_rows, replicate <> trim(replicate) AS outer_space,
       norm <> replicate AS prefixed,
       regexp_matches(split_part(norm, '_', 1), '^D0[0-9]+$') AS zero_padded,
       CASE WHEN starts_with(split_part(norm, '_', 1), 'col') THEN 'D0' ELSE split_part(norm, '_', 1) END
         AS dilution,
       day, condition, wash_type,
       day IS NULL AND condition IS NULL AND wash_type IS NULL AS no_tokens
FROM n
""")

SHEET_PEPTIDE_MISMATCH_SQL = (_SHEET.join(["WITH ", ""]) + """,
measured AS (SELECT DISTINCT experiment_id, peptide FROM transitions WHERE peptide IS NOT NULL),
listed AS (SELECT DISTINCT experiment_id, peptides AS peptide FROM peps WHERE peptides IS NOT NULL),
m_only AS (SELECT * FROM measured m WHERE NOT EXISTS (
             SELECT 1 FROM listed l WHERE l.experiment_id = m.experiment_id AND l.peptide = m.peptide)),
s_only AS (SELECT * FROM listed l WHERE NOT EXISTS (
             SELECT 1 FROM measured m WHERE l.experiment_id = m.experiment_id AND l.peptide = m.peptide))
SELECT m.experiment_id, m.peptide, 'measured_only' AS side,
       (SELECT min(l.peptide) FROM listed l WHERE l.experiment_id = m.experiment_id
          AND lower(trim(l.peptide)) = lower(trim(m.peptide))) AS near_match
FROM m_only m
UNION ALL
SELECT s.experiment_id, s.peptide, 'sheet_only',
       (SELECT min(m.peptide) FROM measured m WHERE m.experiment_id = s.experiment_id
          AND lower(trim(m.peptide)) = lower(trim(s.peptide)))
FROM s_only s
""")

QUANTIFY_UNKNOWN_REPLICATES_SQL = (_FITS_UNGATED + f""",
runs AS (SELECT r.*, r.peptide || '_' || CASE WHEN starts_with(split_part(r.replicate_norm, '_', 1), 'col')
                 THEN 'D0' ELSE split_part(r.replicate_norm, '_', 1) END AS pdn
         FROM ratios r WHERE isfinite(r.area_ratio)),
unknown AS (SELECT * FROM runs u WHERE NOT EXISTS (
              SELECT 1 FROM dil d WHERE d.experiment_id = u.experiment_id AND d.peptide_dilution_name = u.pdn))
SELECT u.experiment_id, u.peptide, u.replicate_norm, f.plot_cat, u.area_ratio,
       f.gradient * u.area_ratio + f.intercept AS estimated_conc
FROM unknown u JOIN rfit f ON u.experiment_id = f.experiment_id AND u.peptide = f.peptide
  AND f.plot_cat = u.peptide || '_' || u.fragment_ion || '_' || CAST(u.product_charge AS VARCHAR) || '+_'
                   || CAST(u.product_charge AS VARCHAR) || '+'
WHERE f.gradient IS NOT NULL
""")

ORDER_RESULTS_SQL = (_QC_GATED + """
SELECT experiment_id,
       row_number() OVER (PARTITION BY experiment_id
                          ORDER BY peptide, replicate, product_charge, fragment_raw) - 1 AS idx,
       peptide, replicate, product_charge, fragment_ion
FROM fitted
""")

_MODES = "SELECT e.experiment_id, coalesce(p.mode, 'single_basic') AS mode FROM experiments e " \
         "LEFT JOIN (" + PROFILE_DATASET_SQL + ") p ON e.experiment_id = p.experiment_id"

# Rows of the job each experiment is routed to, as (experiment_id, mode, peptide, curve, r2,
# fragment, qc_group) for the summaries below.
_CHOSEN = f"""
modes AS ({_MODES}),
paired_rows AS (SELECT experiment_id, peptide, plot_cat AS curve, r2, fragment_ion AS fragment,
                       fit_param_grp AS qc_group FROM ({PAIRED_CALIBRATION_SQL})),
single_rows AS (SELECT experiment_id, peptide, regression_category AS curve, r2,
                       fragment_ion_charged AS fragment, regression_category AS qc_group
                FROM ({INTENSITY_CALIBRATION_SQL})),
basic_rows AS (SELECT experiment_id, peptide, regression_category AS curve, r2,
                      fragment_ion_charged AS fragment, regression_category AS qc_group
               FROM ({BASIC_CALIBRATION_SQL})),
chosen AS (
  SELECT m.mode, r.* FROM paired_rows r JOIN modes m ON r.experiment_id = m.experiment_id
    AND m.mode = 'paired_ratio'
  UNION ALL SELECT m.mode, r.* FROM single_rows r JOIN modes m ON r.experiment_id = m.experiment_id
    AND m.mode = 'single_intensity'
  UNION ALL SELECT m.mode, r.* FROM basic_rows r JOIN modes m ON r.experiment_id = m.experiment_id
    AND m.mode = 'single_basic'
)"""


CALIBRATE_AUTO_SQL = ("WITH " + _CHOSEN + """
SELECT m.experiment_id, m.mode, count(c.experiment_id) AS result_rows
FROM modes m LEFT JOIN chosen c ON m.experiment_id = c.experiment_id
GROUP BY m.experiment_id, m.mode
""")

SUMMARIZE_RESULTS_SQL = ("WITH " + _CHOSEN + """
SELECT experiment_id, mode, count(*) AS n_rows, count(DISTINCT peptide) AS n_peptides,
       count(DISTINCT fragment) AS n_fragments, count(DISTINCT peptide || '|' || curve) AS n_curves,
       count(DISTINCT CASE WHEN r2 IS NOT NULL THEN peptide || '|' || curve END) AS n_fitted_curves,
       count(DISTINCT peptide || '|' || qc_group) AS n_qc_groups
FROM chosen GROUP BY experiment_id, mode
""")

WORST_CURVES_TOP_K_SQL = ("WITH " + _CHOSEN + """,
curves AS (SELECT DISTINCT experiment_id, mode, peptide, curve, r2 FROM chosen WHERE r2 IS NOT NULL)
SELECT experiment_id, CAST(rk AS INTEGER) AS rank, mode, peptide, curve, r2 FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY r2, peptide, curve) AS rk
  FROM curves) WHERE rk <= 10
""")

DROP_INVALID_POINTS_SQL = ("WITH " + ",".join([_CURRENT, _SHEET, _RATIOS, _PRECURSOR]) + ","
    + _intensity_tail("prec").split("\nipts AS")[0].rstrip().rstrip(",") + """,
pm AS (
  SELECT r.experiment_id,
         CASE WHEN d.experiment_id IS NULL OR d.heavy_conc IS NULL OR isnan(d.heavy_conc) THEN 'no_conc'
              WHEN r.area_ratio IS NULL OR isnan(r.area_ratio) OR r.area_min IS NULL OR r.area_max IS NULL
                   OR d.peptides IS NULL THEN 'null_value'
              WHEN abs(r.area_ratio) = CAST('Infinity' AS DOUBLE) THEN 'infinite'
              ELSE 'kept' END AS fate
  FROM ratios r LEFT JOIN dil d ON r.experiment_id = d.experiment_id
   AND r.peptide || '_' || CASE WHEN starts_with(split_part(r.replicate_norm, '_', 1), 'col') THEN 'D0'
                                ELSE split_part(r.replicate_norm, '_', 1) END = d.peptide_dilution_name
),
sm AS (
  SELECT c.experiment_id, CASE WHEN t.concentration_ng_mL IS NULL THEN 'no_conc' ELSE 'kept' END AS fate
  FROM cells c LEFT JOIN tp t ON c.experiment_id = t.experiment_id AND c.peptide = t.peptides
   AND c.day = t.day
),
fates AS (SELECT experiment_id, 'paired_ratio' AS mode, fate FROM pm
          UNION ALL SELECT experiment_id, 'single_intensity', fate FROM sm),
grid AS (SELECT e.experiment_id, m.mode FROM experiments e,
         (VALUES ('paired_ratio'), ('single_intensity')) AS m(mode))
SELECT g.experiment_id, g.mode, count(f.fate) AS candidates,
       count(CASE WHEN f.fate = 'no_conc' THEN 1 END) AS no_conc,
       count(CASE WHEN f.fate = 'null_value' THEN 1 END) AS null_value,
       count(CASE WHEN f.fate = 'infinite' THEN 1 END) AS infinite,
       count(CASE WHEN f.fate = 'kept' THEN 1 END) AS kept
FROM grid g LEFT JOIN fates f ON g.experiment_id = f.experiment_id AND g.mode = f.mode
GROUP BY g.experiment_id, g.mode
""")


WRITE_CALIBRATION_CSV_SQL = ("SELECT experiment_id, mode, result_rows AS rows_written FROM ("
    + CALIBRATE_AUTO_SQL + ") WHERE result_rows > 0")

INGEST_TRANSITIONS_SQL = """
SELECT experiment_id, row_pos, peptide, protein, replicate, precursor_mz, precursor_charge, product_mz,
       product_charge, fragment_ion, CASE WHEN isnan(area) THEN NULL ELSE area END AS area,
       acquired_at, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id, row_pos ORDER BY loaded_at DESC) AS rn_
      FROM transitions
      WHERE experiment_id IN (SELECT experiment_id FROM experiments)
        AND peptide IS NOT NULL AND replicate IS NOT NULL AND fragment_ion IS NOT NULL)
WHERE rn_ = 1
"""

INGEST_CONCENTRATION_SHEETS_SQL = (_SHEET.join(["WITH ", ""]) + """
SELECT o.experiment_id, o.sheet_row, o.sheet_col, o.header, p.peptides,
       CASE WHEN o.dil_digits <> '' THEN 'D' || o.dil_digits END AS dilution,
       CASE WHEN o.day_digits <> '' THEN CAST(o.day_digits AS INTEGER) END AS day,
       o.conc AS concentration
FROM other_cells o LEFT JOIN peps p ON o.experiment_id = p.experiment_id AND o.sheet_row = p.sheet_row
WHERE o.dil_digits <> '' OR o.day_digits <> ''
""")

MULTI_PROTEIN_PEPTIDES_SQL = ("WITH " + _CURRENT + """
SELECT experiment_id, peptide, list_sort(list(DISTINCT protein) FILTER (WHERE protein IS NOT NULL))
         AS proteins,
       count(*) AS n_rows, count(*) - count(protein) AS null_protein_rows
FROM cur WHERE peptide IS NOT NULL GROUP BY experiment_id, peptide
HAVING count(DISTINCT protein) >= 2
""")

CROSS_EXPERIMENT_SLOPE_DRIFT_SQL = (_FITS_UNGATED + """,
c AS (SELECT f.peptide, f.plot_cat, f.experiment_id, f.gradient, e.submitted_at
      FROM rfit f LEFT JOIN experiments e ON f.experiment_id = e.experiment_id
      WHERE isfinite(f.gradient))
SELECT peptide, plot_cat, count(DISTINCT experiment_id) AS n_experiments,
       avg(gradient) AS mean_gradient, stddev_samp(gradient) AS sd_gradient,
       CASE WHEN avg(gradient) <> 0 THEN stddev_samp(gradient) / avg(gradient) END AS cv_gradient,
       arg_min(gradient, (submitted_at, experiment_id)) AS first_gradient,
       arg_max(gradient, (submitted_at, -experiment_id)) AS last_gradient
FROM c GROUP BY peptide, plot_cat HAVING count(DISTINCT experiment_id) >= 2
""")
