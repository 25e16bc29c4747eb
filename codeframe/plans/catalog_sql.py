"""Reference SQL (DuckDB) for header, lake, record, weighting and raster jobs.

Each constant states one job's result over the lake tables registered as
views under their own names.
"""

from __future__ import annotations

from codeframe.functions.formats import SPSS_SAS_DATE_PREFIXES, STATA_DATE_PREFIXES

_STATA = " OR ".join(f"starts_with(display_format, '{p}')" for p in STATA_DATE_PREFIXES)
_OTHER = " OR ".join(f"starts_with(upper(trim(display_format)), '{p}')" for p in SPSS_SAS_DATE_PREFIXES)
_EXT = "CASE WHEN regexp_matches(path, '\\.[^./]*$') THEN lower(regexp_extract(path, '\\.([^./]*)$', 1)) END"

_FILE_COUNTS = """(SELECT h.file_id, coalesce(r.n, 0)::BIGINT AS n_rows, h.n::BIGINT AS n_columns
   FROM (SELECT file_id, count(*) AS n FROM var_headers GROUP BY file_id) h
   LEFT JOIN (SELECT file_id, count(*) AS n FROM survey_records GROUP BY file_id) r USING (file_id))"""

VARIABLE_CATALOG_SQL = f"""
SELECT h.file_id, h.name, h.position, h.label, h.storage_type, h.display_format, h.measure, h.display_width,
       coalesce(len(h.value_labels), 0)::INTEGER AS n_value_labels,
       coalesce(len(h.missing_codes), 0)::INTEGER AS n_missing_codes, c.n_rows, c.n_columns
FROM var_headers h JOIN {_FILE_COUNTS} c USING (file_id)"""

NAME_LABELS_SQL = f"""
SELECT h.file_id, h.name, h.label, h.storage_type, c.n_rows, c.n_columns
FROM var_headers h JOIN {_FILE_COUNTS} c USING (file_id)"""

MISSING_CODE_TABLE_SQL = """
SELECT file_id, name, 'code' AS kind, generate_subscripts(missing_codes, 1)::INTEGER AS ord,
       unnest(missing_codes) AS code, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi
FROM var_headers WHERE len(missing_codes) > 0
UNION ALL
SELECT file_id, name, 'range', generate_subscripts(missing_ranges, 1)::INTEGER,
       NULL::VARCHAR, unnest(missing_ranges).lo, unnest(missing_ranges).hi
FROM var_headers WHERE len(missing_ranges) > 0"""

CLASSIFY_FORMAT_SQL = """
SELECT file_id, name,
       CASE WHEN lower(storage_type) IN ('double', 'float', 'byte', 'long') OR starts_with(lower(storage_type), 'int')
                 THEN 'numeric'
            WHEN lower(storage_type) = 'string' OR starts_with(lower(storage_type), 'str') THEN 'character'
            ELSE 'unknown' END AS var_type,
       storage_type AS original_type
FROM var_headers"""

FLAG_DATE_VARIABLES_SQL = f"""
SELECT file_id, name, display_format, coalesce(({_STATA}) OR ({_OTHER}), false) AS is_date
FROM var_headers"""

NORMALIZE_LABEL_CODES_SQL = """
SELECT file_id, name, e.code, CASE WHEN regexp_full_match(e.code, '-?[0-9]+') THEN TRY_CAST(e.code AS BIGINT) END AS code_int,
       e.label
FROM (SELECT file_id, name, unnest(value_labels) AS e FROM var_headers)"""

FILTER_LABELS_BY_TYPE_SQL = """
SELECT file_id, name, e.code, e.label
FROM (SELECT file_id, name, storage_type, unnest(value_labels) AS e FROM var_headers)
WHERE lower(storage_type) = 'string' OR starts_with(lower(storage_type), 'str')
   OR ((lower(storage_type) IN ('double', 'float', 'byte', 'long') OR starts_with(lower(storage_type), 'int'))
       AND regexp_full_match(trim(e.code), '[+-]?[0-9]+(\\.[0-9]+)?'))"""

MERGE_TAG_MISSINGS_SQL = """
SELECT file_id, name, code, min(origin) AS origin FROM (
  SELECT file_id, name, unnest(missing_codes) AS code, 'declared' AS origin FROM var_headers
  UNION ALL
  SELECT file_id, name, code, 'label' FROM (
    SELECT file_id, name, unnest(value_labels).code AS code FROM var_headers
    WHERE NOT (lower(storage_type) = 'string' OR starts_with(lower(storage_type), 'str'))
       OR coalesce(len(missing_codes), 0) > 0)
  WHERE regexp_full_match(code, '[a-z]')
) WHERE code IS NOT NULL GROUP BY file_id, name, code"""

EXCLUDE_FIELDS_SQL = """
SELECT file_id, name, (row_number() OVER (PARTITION BY file_id ORDER BY position) - 1)::INTEGER AS position,
       label, missing_codes, value_labels
FROM var_headers WHERE name NOT IN ('note', 'hh_id', 'interview_ts', 'Wave')"""

SELECT_VARIABLES_SQL = """
SELECT file_id, name, position, row_number() OVER (PARTITION BY file_id ORDER BY position)::INTEGER AS ord
FROM var_headers WHERE name IN ('wt', 'income', 'age', 'region', 'wt_alt', 'gpa')"""

GEO_FILE_INVENTORY_SQL = f"""
SELECT file_id, path, {_EXT} AS ext,
       CASE WHEN {_EXT} IN ('geojson', 'shp', 'kml', 'kmz', 'gpkg', 'gdb') THEN 'vector'
            WHEN {_EXT} IN ('nc', 'tif', 'bil', 'ascii', 'pdf', 'jpg', 'gif', 'adf', 'ovr') THEN 'raster'
            ELSE 'unknown' END AS kind,
       CASE WHEN {_EXT} IN ('geojson', 'shp', 'kml', 'kmz', 'gpkg', 'gdb', 'json') THEN 'vector'
            WHEN {_EXT} IN ('nc', 'tif', 'bil', 'ascii', 'pdf', 'jpg', 'gif', 'adf', 'ovr', 'tiff', 'txt', 'jpeg')
                 THEN 'raster'
            ELSE 'unknown' END AS kind_wide,
       bytes, modified_at
FROM lake_files"""

CATALOG_UPSERT_SQL = """
SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id, arg_max(bytes, (modified_at, file_id)) AS bytes,
       max(modified_at) AS modified_at, count(*)::INTEGER AS versions, min(created_at) AS first_created
FROM lake_files GROUP BY path"""

LAKE_FILE_SUMMARY_SQL = f"""
WITH f AS (
  SELECT file_id, bytes,
         CASE WHEN {_EXT} IN ('dta', 'sav') THEN 'survey' WHEN {_EXT} = 'csv' THEN 'table'
              WHEN {_EXT} IN ('geojson', 'shp', 'kml', 'kmz', 'gpkg', 'gdb', 'json') THEN 'vector'
              WHEN {_EXT} IN ('nc', 'tif', 'tiff', 'bil', 'ascii', 'asc') THEN 'raster'
              ELSE 'other' END AS kind
  FROM lake_files
),
n AS (
  SELECT file_id, 'survey' AS kind, count(*) AS n FROM survey_records GROUP BY file_id
  UNION ALL SELECT file_id, 'table', count(*) FROM csv_uploads GROUP BY file_id
  UNION ALL SELECT file_id, 'vector', count(*) FROM (SELECT DISTINCT * FROM geo_features) GROUP BY file_id
  UNION ALL SELECT raster_id, 'raster', sum(len(cells)) FROM
      (SELECT DISTINCT ON (raster_id, band, "row") * FROM raster_rows) GROUP BY raster_id
)
SELECT f.file_id, f.kind, f.bytes, coalesce(n.n, 0)::BIGINT AS n_items
FROM f LEFT JOIN n ON n.file_id = f.file_id AND n.kind = f.kind"""

DUPLICATE_CASE_REPORT_SQL = """
WITH d AS (SELECT file_id, case_id, count(*) AS n FROM survey_records GROUP BY ALL),
dr AS (SELECT *, count(*) AS c FROM survey_records GROUP BY ALL),
pc AS (SELECT file_id, case_id, count(*) AS rows_distinct, sum(c) AS rows FROM dr GROUP BY file_id, case_id)
SELECT file_id, sum(rows)::BIGINT AS n_rows, sum(rows_distinct)::BIGINT AS n_distinct_rows,
       (sum(rows) - sum(rows_distinct))::BIGINT AS n_copies, count(*)::BIGINT AS n_cases,
       count(*) FILTER (WHERE rows_distinct > 1)::BIGINT AS n_resent
FROM pc GROUP BY file_id"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT file_id, count(*)::BIGINT AS n_rows, count(interview_ts)::BIGINT AS n_timed,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(interview_ts) > 2592000000000)::BIGINT AS n_late,
       max((epoch_us(received_ts) - epoch_us(interview_ts)) / 86400000000.0) AS max_delay_days,
       max(received_ts) AS last_received
FROM survey_records GROUP BY file_id"""

WEIGHT_AUDIT_SQL = """
WITH w AS (
  SELECT file_id, 'wt' AS weight, wt AS x FROM survey_records
  UNION ALL SELECT file_id, 'wt_alt', wt_alt FROM survey_records
),
a AS (
  SELECT file_id, weight, count(*) AS n_rows, count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS n_null,
         count(*) FILTER (WHERE x = 0) AS n_zero, count(*) FILTER (WHERE x < 0) AS n_negative,
         count(*) FILTER (WHERE NOT isnan(x) AND x >= 1e6) AS n_extreme,
         sum(x) FILTER (WHERE NOT isnan(x)) AS total, max(x) FILTER (WHERE NOT isnan(x)) AS max
  FROM w GROUP BY file_id, weight
)
SELECT h.file_id, h.name AS weight, coalesce(a.n_rows, 0)::BIGINT AS n_rows, coalesce(a.n_null, 0)::BIGINT AS n_null,
       coalesce(a.n_zero, 0)::BIGINT AS n_zero, coalesce(a.n_negative, 0)::BIGINT AS n_negative,
       coalesce(a.n_extreme, 0)::BIGINT AS n_extreme, a.total, a.max
FROM var_headers h LEFT JOIN a ON a.file_id = h.file_id AND a.weight = h.name
WHERE h.name IN ('wt', 'wt_alt')"""

_CODES = """(SELECT file_id, map_from_entries(list((name, {'codes': missing_codes, 'ranges': missing_ranges}))) AS m
   FROM var_headers GROUP BY file_id)"""

_NUM_HIT = """(coalesce(list_contains(list_transform(list_filter(m['{n}'].codes,
      lambda c: regexp_full_match(trim(c), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')),
      lambda c: TRY_CAST(trim(c) AS DOUBLE)), r.{n}::DOUBLE), false)
   OR coalesce(len(list_filter(m['{n}'].ranges, lambda g: r.{n}::DOUBLE BETWEEN g.lo AND g.hi)) > 0, false))"""


def _declared(n: str, expr: str) -> str:
    return f"CASE WHEN m['{n}'] IS NOT NULL THEN {expr} END AS {n}"


APPLY_MISSINGS_SQL = f"""
SELECT r.file_id, r.case_id,
  {_declared('sex', 'CASE WHEN ' + _NUM_HIT.format(n='sex') + ' THEN NULL ELSE r.sex END')},
  {_declared('age', 'CASE WHEN ' + _NUM_HIT.format(n='age') + ' THEN NULL ELSE r.age END')},
  {_declared('hours', 'CASE WHEN ' + _NUM_HIT.format(n='hours') + ' THEN NULL ELSE r.hours END')},
  {_declared('wave', 'CASE WHEN ' + _NUM_HIT.format(n='wave') + ' THEN NULL ELSE r.wave END')},
  {_declared('educ', "CASE WHEN coalesce(list_contains(m['educ'].codes, r.educ), false) THEN NULL ELSE r.educ END")},
  {_declared('income', "CASE WHEN coalesce(list_contains(m['income'].codes, r.income), false) THEN NULL ELSE r.income END")}
FROM survey_records r LEFT JOIN {_CODES} c USING (file_id)"""

NULL_NON_FINITE_SQL = f"""
SELECT r.file_id, r.case_id,
  {', '.join(_declared(n, f'CASE WHEN isnan(r.{n}) OR isinf(r.{n}) THEN NULL ELSE r.{n} END')
             for n in ('gpa', 'hours', 'wt', 'wt_alt'))}
FROM survey_records r LEFT JOIN {_CODES} c USING (file_id)"""


def _render(n: str) -> str:
    return (f"CASE WHEN regexp_full_match(r.{n}, '-?[0-9]+') THEN TRY_CAST(r.{n} AS DECIMAL(38,0))::VARCHAR "
            f"WHEN regexp_full_match(r.{n}, '[0-9]+\\.0+') "
            f"THEN TRY_CAST(regexp_extract(r.{n}, '^(-?[0-9]+)', 1) AS DECIMAL(38,0))::VARCHAR ELSE r.{n} END")


RENDER_MIXED_SQL = f"""
SELECT r.file_id, r.case_id, {_declared('educ', _render('educ'))}, {_declared('income', _render('income'))}
FROM survey_records r LEFT JOIN {_CODES} c USING (file_id)"""


def _split(n: str) -> str:
    num = (f"CASE WHEN regexp_full_match(trim(r.{n}), '[+-]?[0-9]+(\\.[0-9]+)?') "
           f"THEN TRY_CAST(trim(r.{n}) AS DOUBLE) END")
    tag = (f"CASE WHEN NOT coalesce(regexp_full_match(trim(r.{n}), '[+-]?[0-9]+(\\.[0-9]+)?'), false) "
           f"AND coalesce(list_contains(m['{n}'].codes, r.{n}), false) THEN r.{n} END")
    return (f"CASE WHEN m['{n}'] IS NOT NULL THEN {num} END AS {n}_num, "
            f"CASE WHEN m['{n}'] IS NOT NULL THEN {tag} END AS {n}_tag")


SPLIT_MIXED_SQL = f"""
SELECT r.file_id, r.case_id, {_split('educ')}, {_split('income')}
FROM survey_records r LEFT JOIN {_CODES} c USING (file_id)"""


def _tagged(n: str) -> str:
    hit = (f"coalesce(list_contains(list_filter(m['{n}'].codes, lambda c: regexp_full_match(c, '[a-zA-Z]+')), "
           f"r.{n}), false)")
    return _declared(n, f"CASE WHEN {hit} THEN NULL ELSE r.{n} END")


NULL_TAGGED_MISSINGS_SQL = f"""
SELECT r.file_id, r.case_id, {_tagged('educ')}, {_tagged('income')},
  CASE WHEN len(list_filter(m['income'].codes, lambda c: NOT coalesce(regexp_full_match(c, '[a-zA-Z]+'), false))) > 0
       THEN list_filter(m['income'].codes, lambda c: NOT coalesce(regexp_full_match(c, '[a-zA-Z]+'), false)) END
       AS kept_codes
FROM survey_records r LEFT JOIN {_CODES} c USING (file_id)"""

_PAIRS = """
WITH pairs AS (
  SELECT v.file_id, v.name, w.name AS weight FROM var_headers v JOIN var_headers w USING (file_id)
  WHERE v.name IN ('sex', 'age', 'gpa', 'hours', 'wave') AND w.name IN ('wt', 'wt_alt')
),
codes AS """ + _CODES + """,
cleaned AS (
  SELECT r.file_id, p.name, p.weight,
         CASE p.name WHEN 'sex' THEN r.sex::DOUBLE WHEN 'age' THEN r.age::DOUBLE WHEN 'gpa' THEN r.gpa
                     WHEN 'hours' THEN r.hours WHEN 'wave' THEN r.wave::DOUBLE END AS x0,
         CASE p.weight WHEN 'wt' THEN r.wt ELSE r.wt_alt END AS w0, c.m
  FROM survey_records r JOIN pairs p USING (file_id) JOIN codes c USING (file_id)
),
xw AS (
  SELECT file_id, name, weight,
         CASE WHEN x0 IS NULL OR isnan(x0) OR isinf(x0) THEN NULL
              WHEN coalesce(list_contains(list_transform(list_filter(m[name].codes,
                     lambda c: regexp_full_match(trim(c), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')),
                     lambda c: TRY_CAST(trim(c) AS DOUBLE)), x0), false)
                OR coalesce(len(list_filter(m[name].ranges, lambda g: x0 BETWEEN g.lo AND g.hi)) > 0, false) THEN NULL
              ELSE x0 END AS x,
         CASE WHEN isnan(w0) THEN NULL ELSE w0 END AS w
  FROM cleaned
)"""

WEIGHTED_MEAN_SQL = _PAIRS + """
SELECT p.file_id, p.name, p.weight, coalesce(s.n_used, 0)::BIGINT AS n_used, s.wgt_total,
       CASE WHEN coalesce(s.n_used, 0) > 0 AND s.wgt_total <> 0 THEN s.wx / s.wgt_total END AS wgt_mean
FROM pairs p LEFT JOIN (
  SELECT file_id, name, weight, count(*) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS n_used,
         sum(w) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS wgt_total,
         sum(w * x) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS wx
  FROM xw GROUP BY ALL) s USING (file_id, name, weight)"""

WEIGHTED_STDEV_SQL = _PAIRS + """,
m AS (
  SELECT file_id, name, weight, count(*) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS n_used,
         sum(w) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS tw,
         sum(w * x) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) / nullif(sum(w) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL), 0) AS mean
  FROM xw GROUP BY ALL
),
ss AS (
  SELECT xw.file_id, xw.name, xw.weight, sum(w * (x - mean) * (x - mean)) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS ss
  FROM xw JOIN m USING (file_id, name, weight) GROUP BY ALL
)
SELECT p.file_id, p.name, p.weight,
       CASE WHEN m.n_used > 0 AND m.tw > 1 AND ss.ss / (m.tw - 1) >= 0 THEN sqrt(ss.ss / (m.tw - 1)) END AS wgt_stdev
FROM pairs p LEFT JOIN m USING (file_id, name, weight) LEFT JOIN ss USING (file_id, name, weight)"""

WEIGHTED_FREQUENCIES_SQL = _PAIRS + """
SELECT file_id, name, weight, x AS value,
       coalesce(sum(w::DECIMAL(38,12)), 0)::DOUBLE AS wgt_sum, trunc(coalesce(sum(w::DECIMAL(38,12)), 0))::BIGINT AS wgt_freq
FROM xw WHERE x IS NOT NULL GROUP BY file_id, name, weight, x"""

SCAN_CSV_ENCODING_SQL = """
SELECT file_id, CASE WHEN count(*) FILTER (WHERE TRY_CAST(line AS VARCHAR) IS NULL) = 0 THEN 'utf-8' ELSE 'latin-1' END
       AS encoding, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE TRY_CAST(line AS VARCHAR) IS NULL)::BIGINT AS n_invalid
FROM csv_uploads GROUP BY file_id"""

_CELLS = """
WITH rr AS (SELECT DISTINCT ON (raster_id, band, "row") * FROM raster_rows),
c AS (
  SELECT rr.raster_id, rr.band, rr."row", generate_subscripts(rr.cells, 1) - 1 AS col, unnest(rr.cells) AS value
  FROM rr
)"""

RASTER_TO_TABLE_SQL = _CELLS + """
SELECT c.raster_id, c.band, c."row", c.col::INTEGER AS col,
       b.origin_x + (c.col + 0.5) * b.pixel_w AS x, b.origin_y + (c."row" + 0.5) * b.pixel_h AS y, c.value
FROM c JOIN raster_bands b USING (raster_id, band)
WHERE NOT isnan(c.value) AND (b.nodata IS NULL OR c.value <> b.nodata)"""

RASTER_STATISTICS_SQL = _CELLS + """,
s AS (
  SELECT c.raster_id, c.band, count(*) AS n_cells,
         count(*) FILTER (WHERE NOT isnan(c.value) AND NOT coalesce(c.value = b.nodata, false)) AS n_valid,
         count(*) FILTER (WHERE NOT isnan(c.value) AND coalesce(c.value = b.nodata, false)) AS n_nodata,
         count(*) FILTER (WHERE isnan(c.value)) AS n_nan,
         min(c.value) FILTER (WHERE NOT isnan(c.value) AND NOT coalesce(c.value = b.nodata, false)) AS mn,
         max(c.value) FILTER (WHERE NOT isnan(c.value) AND NOT coalesce(c.value = b.nodata, false)) AS mx,
         avg(c.value) FILTER (WHERE NOT isnan(c.value) AND NOT coalesce(c.value = b.nodata, false)) AS mean,
         stddev_samp(c.value) FILTER (WHERE NOT isnan(c.value) AND NOT coalesce(c.value = b.nodata, false)) AS sd
  FROM c JOIN raster_bands b USING (raster_id, band) GROUP BY c.raster_id, c.band
)
SELECT b.raster_id, b.band, coalesce(s.n_cells, 0)::BIGINT AS n_cells, coalesce(s.n_valid, 0)::BIGINT AS n_valid,
       coalesce(s.n_nodata, 0)::BIGINT AS n_nodata, coalesce(s.n_nan, 0)::BIGINT AS n_nan,
       s.mn AS min, s.mx AS max, s.mean, s.sd AS stdev
FROM (SELECT DISTINCT raster_id, band FROM raster_bands) b LEFT JOIN s USING (raster_id, band)"""

GEO_LAYERS_SQL = """
SELECT g.file_id, g.layer, g.file_type, f.path FROM (
  SELECT DISTINCT file_id, layer, 'vector' AS file_type FROM geo_features
  UNION ALL SELECT DISTINCT raster_id, band::VARCHAR, 'raster' FROM raster_bands
) g LEFT JOIN (SELECT DISTINCT ON (file_id) file_id, path FROM lake_files) f USING (file_id)"""

_MOMENTS = """,
mo AS (
  SELECT file_id, name, weight, count(*) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS n_used,
         sum(w) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS tw,
         sum(w * x) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS wx
  FROM xw GROUP BY ALL
),
mm AS (SELECT *, CASE WHEN n_used > 0 AND tw <> 0 THEN wx / tw END AS wgt_mean FROM mo),
sq AS (
  SELECT xw.file_id, xw.name, xw.weight,
         sum(w * (x - wgt_mean) * (x - wgt_mean)) FILTER (WHERE x IS NOT NULL AND w IS NOT NULL) AS ss
  FROM xw JOIN mm USING (file_id, name, weight) GROUP BY ALL
),
wm AS (
  SELECT p.file_id, p.name, p.weight, mm.wgt_mean,
         CASE WHEN mm.n_used > 0 AND mm.tw > 1 AND sq.ss / (mm.tw - 1) >= 0 THEN sqrt(sq.ss / (mm.tw - 1)) END
           AS wgt_stdev
  FROM pairs p LEFT JOIN mm USING (file_id, name, weight) LEFT JOIN sq USING (file_id, name, weight)
)"""


def _facts_sql() -> str:
    from codeframe.plans.profiling_sql import values_cte

    body = values_cte()
    return body[len("WITH "):]


ATTACH_WEIGHTED_STATS_SQL = _PAIRS + _MOMENTS + ",\n" + _facts_sql() + """
SELECT f.file_id, f.name, p.weight, f.mean, f.sd AS stdev, wm.wgt_mean, wm.wgt_stdev
FROM facts f LEFT JOIN pairs p ON p.file_id = f.file_id AND p.name = f.name
LEFT JOIN wm ON wm.file_id = f.file_id AND wm.name = f.name AND wm.weight = p.weight
WHERE f.kind IN ('integer', 'double')"""

DATA_DICTIONARY_WEIGHTED_SQL = _PAIRS + _MOMENTS + ",\n" + _facts_sql() + """
SELECT f.file_id, f.name, p.weight, f.n_valid::BIGINT AS n_valid, f.n_invalid::BIGINT AS n_invalid,
       CASE WHEN f.kind IN ('integer', 'double') THEN f.mn END AS min,
       CASE WHEN f.kind IN ('integer', 'double') THEN f.mx END AS max,
       CASE WHEN f.kind IN ('integer', 'double') THEN f.mean END AS mean,
       CASE WHEN f.kind IN ('integer', 'double') THEN f.sd END AS stdev,
       wm.wgt_mean, wm.wgt_stdev
FROM facts f LEFT JOIN pairs p ON p.file_id = f.file_id AND p.name = f.name
LEFT JOIN wm ON wm.file_id = f.file_id AND wm.name = f.name AND wm.weight = p.weight"""

ATTACH_WEIGHTED_FREQ_SQL = _PAIRS + """,
wf AS (
  SELECT file_id, name, weight, x, coalesce(sum(w::DECIMAL(38,12)), 0) AS s
  FROM xw WHERE x IS NOT NULL GROUP BY ALL
),
""" + _facts_sql() + """
SELECT c.file_id, c.name, c.value, p.weight, c.freq::BIGINT AS freq,
       CASE WHEN p.weight IS NOT NULL THEN coalesce(wf.s, 0)::DOUBLE END AS wgt_sum,
       CASE WHEN p.weight IS NOT NULL THEN trunc(coalesce(wf.s, 0))::BIGINT END AS wgt_freq
FROM counts c JOIN cats k ON k.file_id = c.file_id AND k.name = c.name AND k.is_categorical
LEFT JOIN pairs p ON p.file_id = c.file_id AND p.name = c.name
LEFT JOIN wf ON wf.file_id = c.file_id AND wf.name = c.name AND wf.weight = p.weight
           AND wf.x = coalesce(c.lng::DOUBLE, c.num)"""

_RECORD_COLS = ["hh_id", "wave", "interview_ts", "region", "urban", "sex", "educ", "income", "gpa", "hours",
                "employed", "interview_date", "hh_size", "wt", "wt_alt", "note"]

INGEST_SURVEY_RECORDS_SQL = """
SELECT DISTINCT ON (file_id, case_id) file_id, case_id, hh_id, wave, interview_ts, received_ts, region, urban,
       sex, age, educ, income, gpa, hours, employed, interview_date, hh_size, wt, wt_alt, note
FROM survey_records
ORDER BY file_id, case_id, received_ts DESC NULLS LAST, age DESC NULLS LAST, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in _RECORD_COLS)

STREAM_RECORD_INGEST_SQL = INGEST_SURVEY_RECORDS_SQL

STREAM_CATALOG_UPSERT_SQL = CATALOG_UPSERT_SQL

STREAM_ARRIVALS_PER_DAY_SQL = """
SELECT file_id, (received_ts AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(interview_ts) > 2592000000000)::BIGINT AS n_late
FROM survey_records GROUP BY ALL"""

SINK_CSV_SQL = """
SELECT h.file_id, coalesce(r.n, 0)::BIGINT AS rows_written, h.n::INTEGER AS columns_written
FROM (SELECT file_id, count(*) AS n FROM var_headers GROUP BY file_id) h
LEFT JOIN (SELECT file_id, count(*) AS n FROM survey_records GROUP BY file_id) r USING (file_id)"""

SINK_JSON_SQL = """
SELECT h.file_id, coalesce(r.n, 0)::BIGINT AS rows_written
FROM (SELECT DISTINCT file_id FROM var_headers) h
LEFT JOIN (SELECT file_id, count(*) AS n FROM survey_records GROUP BY file_id) r USING (file_id)"""

CONVERT_TO_CSV_SQL = f"""
WITH latest AS (
  SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id FROM lake_files
  WHERE {_EXT} IN ('dta', 'sav') GROUP BY path
)
SELECT l.path, l.file_id,
       CASE WHEN regexp_matches(l.path, '\\.[^./]*$') THEN regexp_extract(l.path, '^(.*)\\.[^./]*$', 1) || '.csv'
            ELSE l.path || '.csv' END AS output_path,
       coalesce(r.n, 0)::BIGINT AS rows, h.n::INTEGER AS columns
FROM latest l JOIN (SELECT file_id, count(*) AS n FROM var_headers GROUP BY file_id) h USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM survey_records GROUP BY file_id) r USING (file_id)"""

GEO_TO_CSV_SQL = _CELLS + """,
valid AS (
  SELECT c.raster_id, c.band, count(*) AS n FROM c JOIN raster_bands b USING (raster_id, band)
  WHERE NOT isnan(c.value) AND (b.nodata IS NULL OR c.value <> b.nodata) GROUP BY ALL
)
SELECT l.file_id, l.layer, coalesce(n.n, 0)::BIGINT AS rows,
       ['feature_id', 'kind', 'name', 'pop', 'area_km2', 'code', 'crs', 'wkt'] AS columns
FROM (SELECT DISTINCT file_id, layer FROM geo_features) l
LEFT JOIN (SELECT file_id, layer, count(*) AS n FROM (SELECT DISTINCT * FROM geo_features) GROUP BY ALL) n
  USING (file_id, layer)
UNION ALL
SELECT b.raster_id, b.band::VARCHAR, coalesce(v.n, 0)::BIGINT, ['row', 'col', 'x', 'y', 'value']
FROM (SELECT DISTINCT raster_id, band FROM raster_bands) b LEFT JOIN valid v USING (raster_id, band)"""

FEATURE_STATISTICS_SQL = """
WITH f AS (SELECT DISTINCT * FROM geo_features),
v AS (
  SELECT file_id, layer, 'kind' AS attribute, NULL::DOUBLE AS num, kind AS txt FROM f
  UNION ALL SELECT file_id, layer, 'name', NULL, name FROM f
  UNION ALL SELECT file_id, layer, 'pop', pop::DOUBLE, pop::VARCHAR FROM f
  UNION ALL SELECT file_id, layer, 'area_km2', area_km2,
                   CASE WHEN area_km2 = round(area_km2) THEN area_km2::BIGINT::VARCHAR ELSE area_km2::VARCHAR END FROM f
  UNION ALL SELECT file_id, layer, 'code', NULL, code FROM f
),
s AS (
  SELECT file_id, layer, attribute, count(txt) AS n_valid, count(*) FILTER (WHERE txt IS NULL) AS n_invalid,
         min(num) AS mn, max(num) AS mx, avg(num) AS mean, stddev_samp(num) AS sd,
         count(DISTINCT txt) AS n_unique
  FROM v GROUP BY ALL
),
c AS (SELECT file_id, layer, attribute, num, txt, count(*) AS freq FROM v WHERE txt IS NOT NULL GROUP BY ALL),
t AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, layer, attribute ORDER BY freq DESC, num NULLS FIRST, txt) AS rk
  FROM c
)
SELECT s.file_id, s.layer, s.attribute, s.n_valid::BIGINT AS n_valid, s.n_invalid::BIGINT AS n_invalid,
       CASE WHEN s.attribute IN ('pop', 'area_km2') THEN s.mn END AS min,
       CASE WHEN s.attribute IN ('pop', 'area_km2') THEN s.mx END AS max,
       CASE WHEN s.attribute IN ('pop', 'area_km2') THEN s.mean END AS mean,
       CASE WHEN s.attribute IN ('pop', 'area_km2') THEN s.sd END AS stdev,
       s.n_unique::BIGINT AS n_unique,
       CASE WHEN s.attribute = 'name' THEN false WHEN s.attribute = 'code' THEN true ELSE s.n_unique <= 100 END
         AS is_categorical,
       CASE WHEN (CASE WHEN s.attribute = 'name' THEN false WHEN s.attribute = 'code' THEN true
                       ELSE s.n_unique <= 100 END) THEN t.txt END AS top,
       CASE WHEN (CASE WHEN s.attribute = 'name' THEN false WHEN s.attribute = 'code' THEN true
                       ELSE s.n_unique <= 100 END) THEN t.freq END::BIGINT AS top_freq
FROM s LEFT JOIN t ON t.file_id = s.file_id AND t.layer = s.layer AND t.attribute = s.attribute AND t.rk = 1"""

_KEY = ("CASE WHEN regexp_matches({p}, '\\.[^./]*$') THEN regexp_extract({p}, '^(.*)\\.[^./]*$', 1) || '.' || "
        "lower(regexp_extract({p}, '\\.([^./]*)$', 1)) ELSE {p} END")

_REQUESTS = f"""
WITH latest AS (
  SELECT k, arg_max(file_id, (modified_at, file_id)) AS file_id
  FROM (SELECT {_KEY.format(p='path')} AS k, file_id, modified_at FROM lake_files) GROUP BY k
),
req AS (
  SELECT r.*, coalesce(CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' END, false) AS is_object
  FROM job_requests r
),
parsed AS (
  SELECT req.*,
         CASE WHEN is_object THEN CASE WHEN json_type(body, '$.file_path') = 'VARCHAR'
                                       THEN json_extract_string(body, '$.file_path') END END AS file_path,
         CASE WHEN is_object THEN json_extract_string(body, '$.export_format') END AS export_format,
         CASE WHEN is_object THEN CASE WHEN json_type(body, '$.weights') = 'ARRAY' THEN
           from_json(json_extract(body, '$.weights'), '[{{"field":"VARCHAR","weight_field":"VARCHAR"}}]') END END
           AS weights,
         CASE WHEN is_object THEN json_extract_string(body, '$.layer_name_or_band_index') END AS layer
  FROM req
),
matched AS (
  SELECT p.*, l.file_id FROM parsed p LEFT JOIN latest l ON l.k = {_KEY.format(p='p.file_path')}
)"""

VALIDATE_REQUESTS_SQL = _REQUESTS + """,
declared AS (SELECT DISTINCT file_id, name FROM var_headers),
bad AS (
  SELECT m.request_id, count(*) FILTER (WHERE d.name IS NULL) AS n_bad
  FROM (SELECT request_id, file_id, unnest([w.field, w.weight_field]) AS name
        FROM (SELECT request_id, file_id, unnest(weights) AS w FROM matched)
        WHERE w.field IS NULL OR w.weight_field IS NULL OR w.field <> w.weight_field) m
  LEFT JOIN declared d ON d.file_id = m.file_id AND d.name = m.name
  GROUP BY m.request_id
),
checked AS (
  SELECT m.request_id,
         CASE WHEN NOT m.is_object THEN 'bad_json'
              WHEN m.file_path IS NULL THEN 'no_file_path'
              WHEN m.file_id IS NULL THEN 'unknown_file'
              WHEN m.export_format IS NOT NULL AND lower(m.export_format) NOT IN
                   ('csv', 'json', 'dta', 'stata', 'sav', 'spss', 'sas', 'xpt') THEN 'bad_format'
              WHEN m.file_id IN (SELECT file_id FROM var_headers) AND coalesce(b.n_bad, 0) > 0 THEN 'unknown_weight'
         END AS reason,
         row_number() OVER (PARTITION BY m.route, m.body, m.client ORDER BY m.submitted_at, m.request_id) > 1
           AS resubmission
  FROM matched m LEFT JOIN bad b USING (request_id)
)
SELECT request_id, reason IS NULL AS valid, reason, resubmission FROM checked"""

STREAM_REQUEST_VALIDATION_SQL = VALIDATE_REQUESTS_SQL

GEO_REQUESTS_RUN_SQL = _REQUESTS + """,
vec AS (SELECT file_id, list(DISTINCT layer ORDER BY layer) AS layers FROM geo_features GROUP BY file_id),
ras AS (SELECT raster_id AS file_id, max(band) AS n_bands FROM raster_bands GROUP BY raster_id),
g AS (
  SELECT m.request_id, m.is_object, m.layer, v.layers, r.n_bands,
         CASE WHEN v.file_id IS NOT NULL THEN 'vector' WHEN r.file_id IS NOT NULL THEN 'raster' END AS file_type
  FROM matched m LEFT JOIN vec v ON v.file_id = m.file_id LEFT JOIN ras r ON r.file_id = m.file_id
  WHERE m.route IN ('geospatial/metadata-queue', 'geospatial/bounding-box', 'geospatial/data-queue')
),
s AS (
  SELECT *, CASE WHEN NOT is_object THEN 'bad_json'
                 WHEN file_type IS NULL THEN 'unknown_file'
                 WHEN layer IS NOT NULL AND NOT (
                      (file_type = 'vector' AND list_contains(layers, layer))
                      OR (file_type = 'raster' AND regexp_full_match(layer, '[0-9]+')
                          AND TRY_CAST(layer AS INTEGER) BETWEEN 1 AND n_bands)) THEN 'unknown_layer' END AS reason
  FROM g
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'done' ELSE 'error' END AS status, reason,
       CASE WHEN reason IS NULL THEN
         CASE WHEN file_type = 'raster' THEN coalesce(TRY_CAST(layer AS INTEGER)::VARCHAR, '1')
              ELSE coalesce(layer, layers[1]) END END AS target
FROM s"""

EXPORT_DATASET_SQL = _REQUESTS.replace(
    "CASE WHEN is_object THEN json_extract_string(body, '$.layer_name_or_band_index') END AS layer",
    "CASE WHEN is_object THEN json_extract_string(body, '$.layer_name_or_band_index') END AS layer, "
    "CASE WHEN is_object THEN CASE WHEN json_type(body, '$.var_names') = 'ARRAY' THEN "
    "from_json(json_extract(body, '$.var_names'), '[\"VARCHAR\"]') END END AS var_names, "
    "CASE WHEN is_object THEN CASE WHEN json_type(body, '$.exclude_fields') = 'ARRAY' THEN "
    "from_json(json_extract(body, '$.exclude_fields'), '[\"VARCHAR\"]') END END AS exclude_fields") + """,
fmt AS (
  SELECT m.*, CASE WHEN m.export_format IS NULL THEN 'csv'
                   ELSE CASE lower(m.export_format) WHEN 'csv' THEN 'csv' WHEN 'json' THEN 'json'
                        WHEN 'dta' THEN 'dta' WHEN 'stata' THEN 'dta' WHEN 'sav' THEN 'sav' WHEN 'spss' THEN 'sav'
                        WHEN 'sas' THEN 'xpt' WHEN 'xpt' THEN 'xpt' END END AS format,
         m.file_id IN (SELECT file_id FROM var_headers) AS has_headers
  FROM matched m WHERE m.route = 'export-data-queue'
),
st AS (
  SELECT *, is_object AND coalesce(has_headers, false) AND format IS NOT NULL AS ok FROM fmt
),
cols AS (
  SELECT s.request_id, count(*) AS n FROM st s JOIN var_headers h ON h.file_id = s.file_id
  WHERE s.ok AND (coalesce(len(s.var_names), 0) = 0 OR list_contains(s.var_names, h.name))
    AND NOT coalesce(list_contains(s.exclude_fields, h.name), false)
  GROUP BY s.request_id
),
rows AS (SELECT file_id, count(*) AS n FROM survey_records GROUP BY file_id)
SELECT s.request_id, CASE WHEN s.ok THEN 'done' ELSE 'error' END AS status, s.format,
       CASE WHEN s.ok THEN coalesce(r.n, 0) END::BIGINT AS rows,
       CASE WHEN s.ok THEN coalesce(c.n, 0) END::INTEGER AS columns
FROM st s LEFT JOIN cols c USING (request_id) LEFT JOIN rows r ON r.file_id = s.file_id"""

# Coordinates as written in WKT: the shortest decimal form of the double, no trailing ".0".
_NUM = "regexp_replace(CAST({v} AS VARCHAR), '\\.0$', '')"
_POS = "(" + _NUM.format(v="p[1]") + " || ' ' || " + _NUM.format(v="p[2]") + ")"
_RING = "('(' || array_to_string(list_transform({r}, lambda p: " + _POS + "), ', ') || ')')"
_POLY = "('(' || array_to_string(list_transform({g}, lambda r: " + _RING.format(r="r") + "), ', ') || ')')"

_GEOMS = """
WITH f AS (SELECT DISTINCT * FROM geo_features),
g AS (
  SELECT f.*, CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS gtype,
         CASE WHEN json_valid(geometry) THEN json_extract(geometry, '$.coordinates') END AS coords
  FROM f
),
p AS (
  SELECT g.*,
         CASE gtype WHEN 'Point' THEN from_json(coords, '["DOUBLE"]') END AS pt,
         CASE gtype WHEN 'LineString' THEN from_json(coords, '[["DOUBLE"]]') END AS ls,
         CASE gtype WHEN 'Polygon' THEN from_json(coords, '[[["DOUBLE"]]]') END AS pg,
         CASE gtype WHEN 'MultiPolygon' THEN from_json(coords, '[[[["DOUBLE"]]]]') END AS mp
  FROM g
),
u AS (
  SELECT p.*,
         CASE gtype WHEN 'Point' THEN CASE WHEN pt IS NOT NULL THEN [pt] END
                    WHEN 'LineString' THEN ls WHEN 'Polygon' THEN flatten(pg)
                    WHEN 'MultiPolygon' THEN flatten(flatten(mp)) END AS pts
  FROM p
),
v AS (
  SELECT u.*, coalesce(pts IS NOT NULL AND len(pts) > 0 AND len(list_filter(pts, lambda q: q IS NULL OR len(q) < 2
         OR q[1] IS NULL OR q[2] IS NULL OR isnan(q[1]) OR isnan(q[2]))) = 0, false) AS usable
  FROM u
)"""

VECTOR_TO_TABLE_SQL = _GEOMS + """
SELECT file_id, layer, feature_id, kind, name, pop, area_km2, code, crs,
       CASE WHEN usable THEN CASE gtype
         WHEN 'Point' THEN 'POINT (' || (SELECT """ + _POS.replace("p[1]", "pt[1]").replace("p[2]", "pt[2]") + """) || ')'
         WHEN 'LineString' THEN 'LINESTRING ' || """ + _RING.format(r="ls") + """
         WHEN 'Polygon' THEN 'POLYGON ' || """ + _POLY.format(g="pg") + """
         WHEN 'MultiPolygon' THEN 'MULTIPOLYGON (' || array_to_string(list_transform(mp, lambda g: """ + \
    _POLY.format(g="g") + """), ', ') || ')' END END AS wkt
FROM v"""

GEO_BAD_FEATURES_SQL = _GEOMS + """
SELECT file_id, layer, feature_id, CASE WHEN geometry IS NULL THEN 'null' ELSE 'invalid' END AS reason, geometry
FROM v WHERE NOT usable"""


def _wgs84_sql(crs: str, x: str, y: str) -> tuple[str, str]:
    """DuckDB expressions for longitude and latitude of (x, y) in ``crs``."""
    import math

    from codeframe.functions import geo as G

    a, f, k0 = G.WGS84_A, G.WGS84_F, G.UTM_K0
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    beta, delta = G._kruger_coefficients(n)
    lon0 = math.radians((G.UTM_33N_ZONE - 1) * 6 - 180 + 3)
    xi = f"({y} / {k0 * big_a!r})"
    eta = f"(({x} - {G.UTM_FALSE_EASTING!r}) / {k0 * big_a!r})"
    xp = xi + "".join(f" - {b!r} * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})" for j, b in enumerate(beta, 1))
    ep = eta + "".join(f" - {b!r} * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})" for j, b in enumerate(beta, 1))
    chi = f"asin(sin({xp}) / cosh({ep}))"
    phi = chi + "".join(f" + {d!r} * sin({2 * j} * {chi})" for j, d in enumerate(delta, 1))
    r = G.WEB_MERCATOR_R
    lon = (f"CASE {crs} WHEN 'EPSG:4326' THEN {x} WHEN 'EPSG:3857' THEN degrees({x} / {r!r}) "
           f"WHEN 'EPSG:32633' THEN degrees({lon0!r} + atan2(sinh({ep}), cos({xp}))) END")
    lat = (f"CASE {crs} WHEN 'EPSG:4326' THEN {y} WHEN 'EPSG:3857' THEN degrees(2 * atan(exp({y} / {r!r})) - pi() / 2) "
           f"WHEN 'EPSG:32633' THEN degrees({phi}) END")
    return lon, lat


_LON, _LAT = _wgs84_sql("crs", "x", "y")

_EXTENTS = _GEOMS + f""",
vpts AS (
  SELECT file_id, crs, q[1] AS x, q[2] AS y
  FROM (SELECT file_id, crs, unnest(pts) AS q FROM v
        WHERE usable AND crs IN ('EPSG:4326', 'EPSG:3857', 'EPSG:32633'))
),
rpts AS (
  SELECT raster_id AS file_id, crs, origin_x AS x, origin_y AS y FROM raster_bands
  UNION ALL SELECT raster_id, crs, origin_x + width * pixel_w, origin_y + height * pixel_h FROM raster_bands
),
ll AS (SELECT file_id, {_LON} AS lon, {_LAT} AS lat FROM (SELECT * FROM vpts UNION ALL SELECT * FROM rpts)),
box AS (SELECT file_id, min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north
        FROM ll GROUP BY file_id),
flags AS (
  SELECT file_id, bool_and(coalesce(crs IN ('EPSG:4326', 'EPSG:3857', 'EPSG:32633'), false)) AS crs_ok,
         sum(n) AS n_usable
  FROM (SELECT file_id, crs, CASE WHEN usable THEN 1 ELSE 0 END AS n FROM v
        UNION ALL SELECT raster_id, crs, 1 FROM raster_bands)
  GROUP BY file_id
),
ext AS (
  SELECT fl.file_id,
         CASE WHEN NOT fl.crs_ok THEN 'unsupported crs' WHEN fl.n_usable = 0 OR b.west IS NULL THEN 'no geometry' END
           AS bounding_box_error, b.west, b.east, b.south, b.north
  FROM flags fl LEFT JOIN box b USING (file_id)
)"""

GEO_BOUNDING_BOX_SQL = _EXTENTS + """
SELECT file_id,
       CASE WHEN bounding_box_error IS NULL THEN west END AS west, CASE WHEN bounding_box_error IS NULL THEN east END AS east,
       CASE WHEN bounding_box_error IS NULL THEN south END AS south,
       CASE WHEN bounding_box_error IS NULL THEN north END AS north, bounding_box_error
FROM ext"""


def _geohash_sql(lon: str, lat: str, precision: int = 9) -> str:
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    n_bits = 5 * precision
    lon_bits, lat_bits = (n_bits + 1) // 2, n_bits // 2
    xi = f"least(greatest(floor(({lon} + 180.0) / 360.0 * {float(1 << lon_bits)!r})::BIGINT, 0), {(1 << lon_bits) - 1})"
    yi = f"least(greatest(floor(({lat} + 90.0) / 180.0 * {float(1 << lat_bits)!r})::BIGINT, 0), {(1 << lat_bits) - 1})"
    chars = []
    for k in range(precision):
        terms = []
        for t in range(5):
            pos = 5 * k + t
            src, bits = (xi, lon_bits) if pos % 2 == 0 else (yi, lat_bits)
            j = pos // 2
            terms.append(f"((({src}) >> {bits - 1 - j}) & 1) * {1 << (4 - t)}")
        chars.append(f"substr('{alphabet}', (" + " + ".join(terms) + ")::INTEGER + 1, 1)")
    return " || ".join(chars)


GEO_BBOX_GEOHASH_SQL = _EXTENTS + f"""
SELECT file_id, CASE WHEN bounding_box_error IS NULL THEN {_geohash_sql("((west + east) / 2)", "((south + north) / 2)")}
       END AS geohash
FROM ext"""

GEO_METADATA_SQL = _EXTENTS + """,
vec AS (SELECT file_id, 'vector' AS file_type, list(DISTINCT layer ORDER BY layer) AS layers, count(*) AS n_items
        FROM (SELECT DISTINCT * FROM geo_features) GROUP BY file_id),
cells AS (
  SELECT c.raster_id, count(*) AS n FROM (
    SELECT rr.raster_id, rr.band, unnest(rr.cells) AS value
    FROM (SELECT DISTINCT ON (raster_id, band, "row") * FROM raster_rows) rr) c
  JOIN raster_bands b USING (raster_id, band)
  WHERE NOT isnan(c.value) AND (b.nodata IS NULL OR c.value <> b.nodata) GROUP BY c.raster_id
),
ras AS (SELECT b.raster_id AS file_id, 'raster' AS file_type,
               list(DISTINCT b.band::VARCHAR ORDER BY b.band::VARCHAR) AS layers, coalesce(max(c.n), 0) AS n_items
        FROM raster_bands b LEFT JOIN cells c USING (raster_id) GROUP BY b.raster_id),
files AS (SELECT * FROM vec UNION ALL SELECT * FROM ras)
SELECT fi.file_id, lf.path, fi.file_type, fi.layers,
       CASE WHEN e.bounding_box_error IS NULL THEN e.west END AS west,
       CASE WHEN e.bounding_box_error IS NULL THEN e.east END AS east,
       CASE WHEN e.bounding_box_error IS NULL THEN e.south END AS south,
       CASE WHEN e.bounding_box_error IS NULL THEN e.north END AS north,
       e.bounding_box_error, fi.n_items::BIGINT AS n_items
FROM files fi LEFT JOIN (SELECT DISTINCT ON (file_id) file_id, path FROM lake_files) lf USING (file_id)
LEFT JOIN ext e USING (file_id)"""
