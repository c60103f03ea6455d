"""Reference SQL for the score jobs, written for DuckDB over a ``score_lines`` view.

Each constant is named for what it computes; tests compare them with the
Spark plans row for row.
"""

# Fields: split at commas after dropping trailing commas (trailing empty fields).
_FIELDS = """
l AS (
  SELECT value AS line, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM score_lines)"""

# Strict 32-bit integer text, and text trimmed of characters up to U+0020.
_INT = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
_LONG = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int(x: str) -> str:
    return _INT.format(x=x)


def _long(x: str) -> str:
    return _LONG.format(x=x)


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _band(age: str) -> str:
    return f"(CASE WHEN {age} <= 20 THEN 0 WHEN {age} <= 30 THEN 1 ELSE 2 END)"


_STRICT = f"""
strict AS (
  SELECT f[1] AS gender, TRY_CAST(f[3] AS INTEGER) AS age, TRY_CAST(f[4] AS INTEGER) AS score
  FROM l WHERE len(f) >= 4 AND {_int('f[3]')} AND {_int('f[4]')})"""

_REASONS = f"""
reasons AS (
  SELECT line,
    CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN NOT {_int('f[4]')} THEN 'bad_score' END AS score_only,
    CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN NOT {_long(_trim('f[4]'))} THEN 'bad_score' END AS trimmed,
    CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN NOT {_int('f[3]')} THEN 'bad_age'
         WHEN NOT {_int('f[4]')} THEN 'bad_score' END AS strict
  FROM l)"""

_MEAN = "CAST(CAST(sum({s}) AS FLOAT) / CAST(count(*) AS FLOAT) AS FLOAT)"

KEYVALUE_SCAN_SQL = """
SELECT CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS key,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) ELSE '' END AS value
FROM score_lines"""

PARSE_SCORE_SQL = f"""WITH {_FIELDS}
SELECT f[1] AS gender, TRY_CAST(f[4] AS INTEGER) AS score FROM l WHERE len(f) >= 4 AND {_int('f[4]')}"""

PARSE_AGE_SCORE_TEXT_SQL = f"""WITH {_FIELDS}
SELECT f[1] AS gender, {_trim('f[3]')} || ',' || {_trim('f[4]')} AS age_score FROM l WHERE len(f) >= 4"""

PARSE_AGE_SCORE_STRUCT_SQL = f"""WITH {_FIELDS}, {_STRICT}
SELECT gender, {{'age': age, 'score': score}} AS value FROM strict"""

AGE_BAND_SQL = f"""WITH {_FIELDS}, {_STRICT}
SELECT gender, age, score, {_band('age')} AS band FROM strict"""

MALFORMED_RECORDS_SQL = f"""WITH {_FIELDS}, {_REASONS}
SELECT line, strict AS reason FROM reasons WHERE strict IS NOT NULL"""

SCORE_VALIDATION_REPORT_SQL = f"""WITH {_FIELDS}, {_REASONS},
outcomes AS (
  SELECT 'score_only' AS profile, coalesce(score_only, 'kept') AS outcome FROM reasons
  UNION ALL SELECT 'trimmed', coalesce(trimmed, 'kept') FROM reasons
  UNION ALL SELECT 'strict', coalesce(strict, 'kept') FROM reasons)
SELECT profile, outcome, CAST(count(*) AS BIGINT) AS lines FROM outcomes GROUP BY profile, outcome"""

AVG_SCORE_BY_GENDER_SQL = f"""WITH {_FIELDS},
s AS (SELECT f[1] AS gender, TRY_CAST(f[4] AS INTEGER) AS score FROM l WHERE len(f) >= 4 AND {_int('f[4]')})
SELECT gender, {_MEAN.format(s='score')} AS avg_score FROM s GROUP BY gender"""

AVG_SCORE_BY_BAND_SQL = f"""WITH {_FIELDS},
t AS (SELECT f[1] AS gender, {_trim('f[3]')} AS a, {_trim('f[4]')} AS s FROM l WHERE len(f) >= 4),
u AS (
  SELECT gender,
    CASE WHEN {_int('a')} THEN {_band('TRY_CAST(a AS INTEGER)')} ELSE 0 END AS band,
    CASE WHEN {_long('s')} THEN TRY_CAST(s AS BIGINT) END AS score
  FROM t)
SELECT band, gender, {_MEAN.format(s='CAST(score AS HUGEINT)')} AS avg_score
FROM u GROUP BY band, gender HAVING count(score) = count(*)"""

AVG_SCORE_BY_BAND_STRUCT_SQL = f"""WITH {_FIELDS}, {_STRICT}
SELECT {_band('age')} AS band, gender, {_MEAN.format(s='score')} AS avg_score
FROM strict GROUP BY 1, 2"""

MAP_ONLY_EXTRACT_SQL = f"""WITH {_FIELDS}, {_STRICT}
SELECT gender, age, score FROM strict"""

SCORE_TREND_BY_AGE_SQL = f"""WITH {_FIELDS}, {_STRICT}
SELECT gender, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN var_pop(CAST(age AS DOUBLE)) > 0
       THEN covar_pop(CAST(age AS DOUBLE), CAST(score AS DOUBLE)) / var_pop(CAST(age AS DOUBLE)) END AS slope,
  CASE WHEN var_pop(CAST(age AS DOUBLE)) > 0
       THEN avg(CAST(score AS DOUBLE)) - covar_pop(CAST(age AS DOUBLE), CAST(score AS DOUBLE))
            / var_pop(CAST(age AS DOUBLE)) * avg(CAST(age AS DOUBLE))
       ELSE avg(CAST(score AS DOUBLE)) END AS intercept
FROM strict GROUP BY gender"""

# Exact per-group score lists, for checking the rank bound of the approximate median.
SCORES_BY_BAND_SQL = f"""WITH {_FIELDS}, {_STRICT}
SELECT {_band('age')} AS band, gender, list(score ORDER BY score) AS scores FROM strict GROUP BY 1, 2"""

SCORE_STANDINGS_SQL = f"""WITH {_FIELDS}, {_STRICT.replace("AS gender", "AS gender, f[2] AS name")}
SELECT {_band('age')} AS band, gender, name, age, score,
  rank() OVER (PARTITION BY {_band('age')}, gender ORDER BY score DESC) AS place,
  count(*) OVER (PARTITION BY {_band('age')}, gender) AS group_size FROM strict"""
