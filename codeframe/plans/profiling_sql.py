"""Reference SQL (DuckDB) for the profiling jobs, over the lake tables as views.

The common part is a chain of CTEs that unpivots ``survey_records`` into one
row per (file, variable, value), keeps declared variables only, nulls NaN and
infinities and, for the coded variant, nulls declared missing codes and
ranges.  Each constant below states one job's result independently of the
Spark plan.
"""

from __future__ import annotations

from codeframe.functions.text import FLOAT_PATTERN
from codeframe.operators.variables import (
    BOOLEAN, DATE, DOUBLE, INTEGER, TEXT, TIMESTAMP, kind_of,
)
from codeframe.sources.lake import SCHEMAS

_NUMBER_RE = FLOAT_PATTERN.strip("^$")


def _variables() -> list[tuple[str, str]]:
    return [(f.name, kind_of(f.dataType)) for f in SCHEMAS["survey_records"].fields
            if f.name not in ("file_id", "received_ts")]


def _raw_union() -> str:
    parts = []
    for n, k in _variables():
        lng = num = txt = "NULL"
        if k in (INTEGER, BOOLEAN):
            lng = f"{n}::BIGINT"
        elif k == DOUBLE:
            num = f"CASE WHEN isnan({n}) OR isinf({n}) THEN NULL ELSE {n} END"
        elif k == TEXT:
            txt = n
        elif k == DATE:
            lng = f"({n} - DATE '1970-01-01')::BIGINT"
        elif k == TIMESTAMP:
            lng = f"epoch_us({n})"
        parts.append(f"SELECT file_id, '{n}' AS name, {lng}::BIGINT AS lng, {num}::DOUBLE AS num, "
                     f"{txt}::VARCHAR AS txt FROM survey_records")
    return "\n    UNION ALL ".join(parts)


def _kinds() -> str:
    return ", ".join(f"('{n}', '{k}')" for n, k in _variables())


_HIT = f"""CASE
      WHEN k.kind IN ('integer', 'double') THEN
        coalesce(list_contains(list_transform(list_filter(h.missing_codes,
                   lambda c: regexp_full_match(trim(c), '{_NUMBER_RE}')),
                   lambda c: TRY_CAST(trim(c) AS DOUBLE)), coalesce(r.lng::DOUBLE, r.num)), false)
        OR coalesce(len(list_filter(h.missing_ranges,
                   lambda g: coalesce(r.lng::DOUBLE, r.num) BETWEEN g.lo AND g.hi)) > 0, false)
      WHEN k.kind = 'text' THEN coalesce(list_contains(h.missing_codes, r.txt), false)
      ELSE false END"""


def values_cte(apply_codes: bool = True, tags_missing: bool = False) -> str:
    """CTEs kinds(name, kind), file_rows(file_id, n_rows), vals(file_id, name, kind, lng, num, txt, v, value)."""
    hit = _HIT if apply_codes else "false"
    if tags_missing:
        hit = f"({hit}) OR (k.kind = 'text' AND coalesce(regexp_full_match(r.txt, '[a-z]'), false))"
    return f"""WITH kinds(name, kind) AS (VALUES {_kinds()}),
file_rows AS (SELECT file_id, count(*) AS n_rows FROM survey_records GROUP BY file_id),
raw AS (
    {_raw_union()}
),
marked AS (
  SELECT r.file_id, r.name, k.kind, r.lng, r.num, r.txt, {hit} AS hit
  FROM raw r JOIN var_headers h ON h.file_id = r.file_id AND h.name = r.name
  JOIN kinds k ON k.name = r.name
),
vals AS (
  SELECT file_id, name, kind,
         CASE WHEN hit THEN NULL ELSE lng END AS lng,
         CASE WHEN hit THEN NULL ELSE num END AS num,
         CASE WHEN hit THEN NULL ELSE txt END AS txt,
         CASE WHEN hit THEN NULL ELSE coalesce(lng::DOUBLE, num) END AS v,
         CASE WHEN hit THEN NULL
              WHEN kind = 'boolean' THEN CASE lng WHEN 1 THEN 'true' WHEN 0 THEN 'false' END
              WHEN lng IS NOT NULL THEN lng::VARCHAR
              WHEN num IS NOT NULL AND num = round(num) THEN num::BIGINT::VARCHAR
              WHEN num IS NOT NULL THEN num::VARCHAR
              ELSE txt END AS value
  FROM marked
),
stats AS (
  SELECT file_id, name, kind, count(value) AS n_valid, min(v) AS mn, max(v) AS mx, avg(v) AS mean,
         stddev_samp(v) AS sd, bool_and(num = round(num)) AS whole, count(DISTINCT value) AS n_distinct
  FROM vals GROUP BY file_id, name, kind
),
facts AS (
  SELECT h.file_id, h.name, h.position, h.label, h.storage_type, h.measure, h.value_labels,
         h.missing_codes, h.missing_ranges, k.kind,
         coalesce(fr.n_rows, 0) AS n_rows, coalesce(s.n_valid, 0) AS n_valid,
         coalesce(fr.n_rows, 0) - coalesce(s.n_valid, 0) AS n_invalid,
         s.mn, s.mx, s.mean, s.sd, s.whole, coalesce(s.n_distinct, 0) AS n_distinct,
         coalesce(len(h.value_labels) > 0, false) AS has_labels,
         ((k.kind = 'integer') OR (k.kind = 'double' AND coalesce(s.whole, false)))
           AND coalesce(s.n_valid, 0) > 0 AS integer_like
  FROM var_headers h LEFT JOIN kinds k ON k.name = h.name
  LEFT JOIN file_rows fr ON fr.file_id = h.file_id
  LEFT JOIN stats s ON s.file_id = h.file_id AND s.name = h.name
),
cats AS (
  SELECT *, has_labels OR (integer_like AND n_distinct BETWEEN 1 AND 100) AS is_categorical FROM facts
),
counts AS (
  SELECT file_id, name, kind, lng, num, txt, value, count(*) AS freq
  FROM vals WHERE value IS NOT NULL GROUP BY ALL
)"""


VALID_INVALID_COUNTS_SQL = values_cte() + """
SELECT file_id, name, n_valid::BIGINT AS n_valid, n_invalid::BIGINT AS n_invalid FROM facts"""

NUMERIC_SUMMARY_SQL = values_cte() + """
SELECT file_id, name, mn AS min, mx AS max, mean, sd AS stdev FROM facts
WHERE kind IN ('integer', 'double')"""

VALID_RANGE_SQL = values_cte() + """
SELECT file_id, name, n_valid::BIGINT AS n_valid,
       CASE WHEN kind IN ('integer', 'double') THEN mn END AS min,
       CASE WHEN kind IN ('integer', 'double') THEN mx END AS max
FROM facts"""

STRING_SUMMARY_SQL = values_cte() + """,
ranked AS (
  SELECT file_id, name, txt, freq, row_number() OVER (PARTITION BY file_id, name ORDER BY freq DESC, txt) AS rk,
         count(*) OVER (PARTITION BY file_id, name) AS n_unique
  FROM counts WHERE kind = 'text'
)
SELECT f.file_id, f.name, coalesce(r.n_unique, 0)::BIGINT AS n_unique, r.txt AS top, r.freq::BIGINT AS top_freq
FROM facts f LEFT JOIN ranked r ON r.file_id = f.file_id AND r.name = f.name AND r.rk = 1
WHERE f.kind = 'text'"""

FREQUENCIES_SQL = values_cte() + """
SELECT c.file_id, c.name, c.value, c.freq::BIGINT AS freq
FROM counts c JOIN facts f ON f.file_id = c.file_id AND f.name = c.name
WHERE f.kind IN ('integer', 'boolean', 'text') OR (f.kind = 'double' AND coalesce(f.whole, false))"""

DETECT_CATEGORICAL_SQL = values_cte() + """
SELECT file_id, name, has_labels, integer_like, n_distinct::BIGINT AS n_distinct, is_categorical FROM cats"""

CATEGORICAL_PROFILE_SQL = values_cte() + """
SELECT file_id, name, n_rows::BIGINT AS n_rows, n_distinct::BIGINT AS n_distinct,
       CASE WHEN n_rows > 0 THEN n_distinct::DOUBLE / n_rows END AS ratio,
       CASE WHEN has_labels THEN true
            WHEN kind = 'text' THEN n_distinct <= 50
            WHEN kind IN ('integer', 'double') THEN n_distinct <= 50 AND (
                 coalesce(n_distinct::DOUBLE / nullif(n_rows, 0) <= 0.05, false)
                 OR (coalesce(whole OR kind = 'integer', false) AND mn IS NOT NULL AND mx - mn <= 20))
            ELSE false END AS is_categorical
FROM facts"""

ORDERED_CATEGORIES_SQL = values_cte() + """,
cc AS (
  SELECT c.*, regexp_full_match(trim(c.txt), '[+-]?[0-9]+(\\.[0-9]+)?') AS reads
  FROM counts c JOIN cats k ON k.file_id = c.file_id AND k.name = c.name WHERE k.is_categorical
),
mix AS (
  SELECT *, (bool_or(reads) OVER w AND NOT bool_and(reads) OVER w) AS mixed FROM cc
  WINDOW w AS (PARTITION BY file_id, name)
)
SELECT file_id, name, value,
       row_number() OVER (PARTITION BY file_id, name ORDER BY
           CASE WHEN kind = 'text' THEN CASE WHEN mixed AND reads THEN TRY_CAST(trim(txt) AS DOUBLE) END
                ELSE coalesce(lng::DOUBLE, num) END NULLS LAST,
           lng NULLS LAST, num NULLS LAST, txt NULLS LAST)::INTEGER AS ord,
       freq::BIGINT AS freq
FROM mix"""

LABEL_CATEGORIES_SQL = values_cte() + """,
entries AS (
  SELECT file_id, name, unnest(value_labels) AS e, generate_subscripts(value_labels, 1) AS ord
  FROM var_headers
),
cc AS (
  SELECT c.* FROM counts c JOIN cats k ON k.file_id = c.file_id AND k.name = c.name WHERE k.is_categorical
),
matched AS (
  SELECT cc.file_id, cc.name, cc.value, cc.freq,
         min_by(coalesce(e.e.label, ''), e.ord) AS label
  FROM cc LEFT JOIN entries e ON e.file_id = cc.file_id AND e.name = cc.name AND (
       (cc.kind IN ('integer', 'double', 'boolean')
        AND CASE WHEN regexp_full_match(trim(e.e.code), '[+-]?[0-9]+(\\.[0-9]+)?')
                 THEN TRY_CAST(trim(e.e.code) AS DOUBLE) END = coalesce(cc.lng::DOUBLE, cc.num))
       OR (cc.kind = 'text' AND e.e.code = cc.txt))
  GROUP BY ALL
)
SELECT m.file_id, m.name, m.value, m.freq::BIGINT AS freq,
       CASE WHEN f.has_labels THEN coalesce(m.label, '') END AS label
FROM matched m JOIN facts f ON f.file_id = m.file_id AND f.name = m.name"""

TOP_CATEGORIES_SQL = values_cte() + """,
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY file_id, name ORDER BY freq DESC, lng NULLS LAST,
                                 num NULLS LAST, txt NULLS LAST) AS rk,
         regexp_full_match(trim(c.txt), '[+-]?[0-9]+(\\.[0-9]+)?') AS reads
  FROM counts c WHERE name IN ('region', 'educ', 'income', 'age')
),
mix AS (
  SELECT *, (bool_or(reads) OVER w AND NOT bool_and(reads) OVER w) AS mixed FROM ranked
  WINDOW w AS (PARTITION BY file_id, name)
)
SELECT file_id, name, value, freq::BIGINT AS freq,
       row_number() OVER (PARTITION BY file_id, name ORDER BY
           CASE WHEN kind = 'text' THEN CASE WHEN mixed AND reads THEN TRY_CAST(trim(txt) AS DOUBLE) END
                ELSE coalesce(lng::DOUBLE, num) END NULLS LAST,
           lng NULLS LAST, num NULLS LAST, txt NULLS LAST)::INTEGER AS ord
FROM mix WHERE rk <= 1000"""

MEASUREMENT_LEVEL_SQL = values_cte() + """
SELECT file_id, name,
       CASE WHEN is_categorical THEN 'discrete'
            WHEN lower(trim(measure)) IN ('nominal', 'ordinal') THEN 'discrete'
            ELSE 'contin' END AS interval
FROM cats"""

DATASET_SHAPE_SQL = """
SELECT h.file_id, coalesce(r.n, 0)::BIGINT AS n_rows, h.n_columns::BIGINT AS n_columns
FROM (SELECT file_id, count(*) AS n_columns FROM var_headers GROUP BY file_id) h
LEFT JOIN (SELECT file_id, count(*) AS n FROM survey_records GROUP BY file_id) r USING (file_id)"""

TAGGED_MISSING_SUMMARY_SQL = values_cte(apply_codes=False) + """
SELECT c.file_id, c.name, c.txt AS tag, c.freq::BIGINT AS n,
       coalesce(list_contains(f.missing_codes, c.txt), false) AS declared
FROM counts c JOIN facts f ON f.file_id = c.file_id AND f.name = c.name
WHERE c.kind = 'text' AND regexp_full_match(c.txt, '[a-z]')"""

PROMOTE_NUMERIC_SQL = values_cte() + """,
p AS (
  SELECT file_id, name, count(txt) AS n_nonnull,
         count(*) FILTER (WHERE regexp_full_match(trim(txt), '[+-]?[0-9]+(\\.[0-9]+)?')) AS n_parse,
         bool_and(TRY_CAST(trim(txt) AS DOUBLE) = round(TRY_CAST(trim(txt) AS DOUBLE)))
           FILTER (WHERE regexp_full_match(trim(txt), '[+-]?[0-9]+(\\.[0-9]+)?')) AS whole
  FROM vals WHERE kind = 'text' GROUP BY file_id, name
)
SELECT f.file_id, f.name, coalesce(p.n_nonnull, 0)::BIGINT AS n_nonnull, coalesce(p.n_parse, 0)::BIGINT AS n_parse,
       coalesce(p.n_nonnull, 0) > 0 AND p.n_parse = p.n_nonnull AS promoted,
       coalesce(p.n_nonnull, 0) > 0 AND p.n_parse = p.n_nonnull AND coalesce(p.whole, true) AS integer
FROM facts f LEFT JOIN p ON p.file_id = f.file_id AND p.name = f.name
WHERE f.kind = 'text' AND coalesce(len(f.missing_codes), 0) > 0"""

CHECK_RESIDUAL_TAGS_SQL = values_cte(apply_codes=False) + """
SELECT f.file_id, f.name, coalesce(c.n, 0)::BIGINT AS n_residual, coalesce(c.n, 0) = 0 AS ok
FROM facts f LEFT JOIN (
  SELECT r.file_id, r.name, count(*) AS n
  FROM raw r JOIN var_headers h ON h.file_id = r.file_id AND h.name = r.name
  WHERE regexp_full_match(r.txt, '[a-zA-Z]')
    AND NOT coalesce(list_contains(list_filter(h.missing_codes, lambda c: regexp_full_match(c, '[a-zA-Z]+')), r.txt), false)
  GROUP BY r.file_id, r.name
) c ON c.file_id = f.file_id AND c.name = f.name
WHERE f.kind = 'text'"""

VALUE_LABEL_TABLE_SQL = values_cte(apply_codes=False) + """,
entries AS (
  SELECT file_id, name, generate_subscripts(value_labels, 1)::INTEGER AS ord, unnest(value_labels) AS e
  FROM var_headers WHERE len(value_labels) > 0
)
SELECT e.file_id, e.name, e.ord, e.e.code AS code, e.e.label AS label,
       EXISTS (SELECT 1 FROM counts c WHERE c.file_id = e.file_id AND c.name = e.name AND (
         (c.kind IN ('integer', 'double', 'boolean')
          AND CASE WHEN regexp_full_match(trim(e.e.code), '[+-]?[0-9]+(\\.[0-9]+)?')
                   THEN TRY_CAST(trim(e.e.code) AS DOUBLE) END = coalesce(c.lng::DOUBLE, c.num))
         OR (c.kind = 'text' AND c.txt = e.e.code))) AS observed
FROM entries e"""

FLAG_MISSING_CATEGORIES_SQL = values_cte(apply_codes=False) + """
SELECT c.file_id, c.name, c.value, c.freq::BIGINT AS freq,
       CASE WHEN c.kind IN ('integer', 'double') THEN
              coalesce(list_contains(list_transform(list_filter(k.missing_codes,
                  lambda x: regexp_full_match(trim(x), '""" + _NUMBER_RE + """')),
                  lambda x: TRY_CAST(trim(x) AS DOUBLE)), coalesce(c.lng::DOUBLE, c.num)), false)
              OR coalesce(len(list_filter(k.missing_ranges,
                  lambda g: coalesce(c.lng::DOUBLE, c.num) BETWEEN g.lo AND g.hi)) > 0, false)
            WHEN c.kind = 'text' THEN coalesce(list_contains(k.missing_codes, c.txt), false)
            ELSE false END AS is_missing
FROM counts c JOIN cats k ON k.file_id = c.file_id AND k.name = c.name WHERE k.is_categorical"""

NARROW_TYPES_SQL = values_cte() + """,
p AS (
  SELECT file_id, name, count(txt) AS n_nonnull,
         count(*) FILTER (WHERE regexp_full_match(trim(txt), '[+-]?[0-9]+(\\.[0-9]+)?')) AS n_parse,
         bool_and(TRY_CAST(trim(txt) AS DOUBLE) = round(TRY_CAST(trim(txt) AS DOUBLE)))
           FILTER (WHERE regexp_full_match(trim(txt), '[+-]?[0-9]+(\\.[0-9]+)?')) AS whole
  FROM vals WHERE kind = 'text' GROUP BY file_id, name
),
types(name, t) AS (VALUES ('case_id', 'bigint'), ('hh_id', 'bigint'), ('wave', 'int'), ('interview_ts', 'timestamp'),
  ('region', 'string'), ('urban', 'boolean'), ('sex', 'bigint'), ('age', 'bigint'), ('educ', 'string'),
  ('income', 'string'), ('gpa', 'double'), ('hours', 'double'), ('employed', 'boolean'), ('interview_date', 'date'),
  ('hh_size', 'int'), ('wt', 'double'), ('wt_alt', 'double'), ('note', 'string'))
SELECT f.file_id, f.name, t.t AS source_type,
       CASE WHEN f.kind = 'integer' THEN 'bigint'
            WHEN f.kind = 'double' THEN CASE WHEN f.n_valid > 0 AND coalesce(f.whole, false)
                 AND greatest(abs(f.mn), abs(f.mx)) < 9.223372036854775807e18 THEN 'bigint' ELSE 'double' END
            WHEN f.kind = 'text' THEN CASE
                 WHEN coalesce(len(f.missing_codes), 0) > 0 AND f.n_valid > 0 AND p.n_parse = f.n_valid
                      AND coalesce(p.whole, false) THEN 'bigint'
                 WHEN coalesce(len(f.missing_codes), 0) > 0 AND f.n_valid > 0 AND p.n_parse = f.n_valid THEN 'double'
                 ELSE 'string' END
            ELSE t.t END AS target_type
FROM facts f JOIN types t ON t.name = f.name LEFT JOIN p ON p.file_id = f.file_id AND p.name = f.name"""

DATA_DICTIONARY_SQL = values_cte(apply_codes=False, tags_missing=True) + """,
entries AS (
  SELECT file_id, name, unnest(value_labels) AS e, generate_subscripts(value_labels, 1) AS ord FROM var_headers
),
labelled AS (
  SELECT c.file_id, c.name, c.lng, c.num, c.txt, c.value, c.freq, min_by(coalesce(e.e.label, ''), e.ord) AS label
  FROM counts c JOIN cats k ON k.file_id = c.file_id AND k.name = c.name AND k.is_categorical
  LEFT JOIN entries e ON e.file_id = c.file_id AND e.name = c.name AND (
       (c.kind IN ('integer', 'double', 'boolean')
        AND CASE WHEN regexp_full_match(trim(e.e.code), '[+-]?[0-9]+(\\.[0-9]+)?')
                 THEN TRY_CAST(trim(e.e.code) AS DOUBLE) END = coalesce(c.lng::DOUBLE, c.num))
       OR (c.kind = 'text' AND e.e.code = c.txt))
  GROUP BY ALL
),
arrays AS (
  SELECT l.file_id, l.name,
         list({'value': l.value, 'freq': l.freq,
               'label': CASE WHEN k.has_labels THEN coalesce(l.label, '') END}
              ORDER BY l.lng NULLS FIRST, l.num NULLS FIRST, l.txt NULLS FIRST) AS categories
  FROM labelled l JOIN cats k ON k.file_id = l.file_id AND k.name = l.name
  GROUP BY l.file_id, l.name
)
SELECT k.file_id, k.name, k.position, k.label,
       CASE WHEN lower(k.storage_type) IN ('double', 'float', 'byte', 'long') OR starts_with(lower(k.storage_type), 'int')
                 THEN 'numeric'
            WHEN lower(k.storage_type) = 'string' OR starts_with(lower(k.storage_type), 'str') THEN 'character'
            ELSE 'unknown' END AS var_type,
       CASE WHEN k.is_categorical THEN 'discrete'
            WHEN lower(trim(k.measure)) IN ('nominal', 'ordinal') THEN 'discrete' ELSE 'contin' END AS interval,
       k.n_valid::BIGINT AS n_valid, k.n_invalid::BIGINT AS n_invalid,
       CASE WHEN k.kind IN ('integer', 'double') THEN k.mn END AS min,
       CASE WHEN k.kind IN ('integer', 'double') THEN k.mx END AS max,
       CASE WHEN k.kind IN ('integer', 'double') THEN k.mean END AS mean,
       CASE WHEN k.kind IN ('integer', 'double') THEN k.sd END AS stdev,
       CASE WHEN k.is_categorical THEN coalesce(a.categories, []) END AS categories
FROM cats k LEFT JOIN arrays a ON a.file_id = k.file_id AND a.name = k.name"""
