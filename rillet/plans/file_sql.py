"""Reference SQL for the loading and publishing jobs, written for DuckDB.

Views are named after the tables. Each constant is named for what it
computes; tests compare them with the Spark jobs row for row.
"""

from rillet.plans.stock_sql import rating_ctes

_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _float(x: str) -> str:
    v = f"(CASE WHEN regexp_full_match(trim({x}), {_NUMBER}) THEN TRY_CAST(trim({x}) AS FLOAT) END)"
    return f"(CASE WHEN NOT isinf({v}) THEN {v} END)"


def _long(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def _text(x: str) -> str:
    return f"NULLIF({x}, '')"


def _split(table: str) -> str:
    return f"""
s AS (
  SELECT source_file, line_no, value AS line, c AS clean, string_split(c, ',') AS f
  FROM (SELECT *, regexp_replace(regexp_replace(value, '\\r$', ''), '^\\x{{FEFF}}', '') AS c FROM {table}))"""


def _price_fields(typed_dates: bool) -> str:
    date = _date("f[3]") if typed_dates else _text("f[3]")
    return (
        f"{_text('f[1]')} AS xchange, {_text('f[2]')} AS stock_symbol, {date} AS trade_date, "
        f"{_float('f[4]')} AS opening_price, {_float('f[5]')} AS high_price, {_float('f[6]')} AS low_price, "
        f"{_float('f[7]')} AS closing_price, {_long('f[8]')} AS stock_volume, {_float('f[9]')} AS adjusted_close"
    )


def _dividend_fields(typed_dates: bool) -> str:
    date = _date("f[3]") if typed_dates else _text("f[3]")
    return f"{_text('f[1]')} AS xchange, {_text('f[2]')} AS stock_symbol, {date} AS div_date, " \
           f"{_float('f[4]')} AS dividend"


_NOT_BLANK = "trim(clean) <> ''"

DELIMITED_SCAN_PRICES_SQL = (
    f"WITH {_split('price_lines')} SELECT source_file, line_no, {_price_fields(False)} FROM s WHERE {_NOT_BLANK}"
)
DELIMITED_SCAN_DIVIDENDS_SQL = (
    f"WITH {_split('dividend_lines')} SELECT source_file, line_no, {_dividend_fields(False)} "
    f"FROM s WHERE {_NOT_BLANK}"
)


def _reason(n: int, numbers: list[tuple[int, str]]) -> str:
    bad_number = " OR ".join(
        f"{_float(f'f[{i}]') if kind == 'float' else _long(f'f[{i}]')} IS NULL" for i, kind in numbers
    )
    return f"""CASE WHEN trim(clean) = '' THEN 'blank'
  WHEN f[1] = 'xchange' THEN 'header'
  WHEN len(f) <> {n} THEN 'field_count'
  WHEN coalesce(f[1], '') = '' OR coalesce(f[2], '') = '' THEN 'missing_key'
  WHEN {_date('f[3]')} IS NULL THEN 'bad_date'
  WHEN {bad_number} THEN 'bad_number' END"""


_PRICE_REASON = _reason(9, [(4, "float"), (5, "float"), (6, "float"), (7, "float"), (8, "long"), (9, "float")])
_DIVIDEND_REASON = _reason(4, [(4, "float")])

PRICE_LINE_REJECTS_SQL = f"""WITH {_split('price_lines')}
SELECT source_file, line_no, line, reason FROM (SELECT *, {_PRICE_REASON} AS reason FROM s)
WHERE reason IS NOT NULL"""

DIVIDEND_LINE_REJECTS_SQL = f"""WITH {_split('dividend_lines')}
SELECT source_file, line_no, line, reason FROM (SELECT *, {_DIVIDEND_REASON} AS reason FROM s)
WHERE reason IS NOT NULL"""

_NEW_PRICES = f"""
new_prices AS (
  WITH {_split('price_lines')} SELECT {_price_fields(True)} FROM s WHERE {_NOT_BLANK})"""

_NEW_DIVIDENDS = f"""
new_dividends AS (
  WITH {_split('dividend_lines')} SELECT {_dividend_fields(True)} FROM s WHERE {_NOT_BLANK})"""

CSV_TO_JDBC_SQL = f"WITH {_NEW_PRICES} SELECT * FROM new_prices"

JDBC_IMPORT_SQL = "SELECT * FROM daily_price"

_PRICE_COLUMNS = (
    "xchange, stock_symbol, trade_date, opening_price, high_price, low_price, closing_price, "
    "stock_volume, adjusted_close"
)

_COMBINED = f"""{_NEW_PRICES}, {_NEW_DIVIDENDS},
all_prices AS (
  SELECT {_PRICE_COLUMNS} FROM daily_price UNION ALL SELECT {_PRICE_COLUMNS} FROM new_prices),
all_dividends AS (
  SELECT xchange, stock_symbol, div_date, dividend FROM dividends
  UNION ALL SELECT xchange, stock_symbol, div_date, dividend FROM new_dividends)"""

STOCK_ETL_SQL = f"WITH {_COMBINED}, {rating_ctes('all_prices', 'all_dividends')} SELECT * FROM r"
STOCK_RATING_UPSERT_SQL = STOCK_ETL_SQL

JDBC_EXPORT_SQL = f"WITH {rating_ctes()} SELECT * FROM r"
MANAGED_TABLE_SQL = JDBC_EXPORT_SQL
EXTERNAL_TABLE_SQL = (
    f"WITH {rating_ctes()} SELECT NULLIF(stock_symbol, '') AS stock_symbol, year, prating, drating FROM r"
)

# Distinct passing lines of the price files, as the streaming ingest loads them.
STREAMING_PRICE_INGEST_SQL = f"""WITH {_split('(SELECT DISTINCT ON (source_file, line_no) * FROM price_lines)')}
SELECT source_file, line_no, {_price_fields(False)} FROM (SELECT *, {_PRICE_REASON} AS reason FROM s)
WHERE reason IS NULL"""

LATE_PRICE_CORRECTIONS_SQL = """WITH l AS (SELECT DISTINCT source_file, line_no, value FROM price_update_lines),
f AS (SELECT substr(source_file, 13, 10) AS day, string_split(regexp_replace(value, '\\r$', ''), ',')[3] AS traded FROM l),
d AS (SELECT TRY_CAST(day AS DATE) AS file_day, TRY_CAST(traded AS DATE) AS trade_date FROM f
      WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(traded, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT file_day, count(*) AS dated_lines, count(*) FILTER (trade_date < file_day) AS late_lines,
       min(trade_date) FILTER (trade_date < file_day) AS oldest_trade_date
FROM d WHERE file_day IS NOT NULL AND trade_date IS NOT NULL GROUP BY file_day"""

_PASSING = (
    f"SELECT DISTINCT 0 AS feed, s.* FROM ({DELIMITED_SCAN_PRICES_SQL}) s"
    f" ANTI JOIN ({PRICE_LINE_REJECTS_SQL}) r ON s.source_file = r.source_file AND s.line_no = r.line_no"
)
CORRECTED_PRICE_TABLE_SQL = f"""WITH p AS ({_PASSING}
UNION ALL {_PASSING.replace("price_lines", "price_update_lines").replace("0 AS feed", "1 AS feed")})
SELECT xchange, stock_symbol, CAST(trade_date AS DATE) AS trade_date, opening_price, high_price, low_price, closing_price,
       stock_volume, adjusted_close, count(*) OVER (PARTITION BY xchange, stock_symbol, trade_date) AS versions
FROM p QUALIFY row_number() OVER (PARTITION BY xchange, stock_symbol, trade_date
                                  ORDER BY feed DESC, source_file DESC, line_no DESC) = 1"""

_HISTORY = f"""p AS ({_PASSING}
UNION ALL {_PASSING.replace("price_lines", "price_update_lines").replace("0 AS feed", "1 AS feed")}),
d AS (SELECT *, TRY_CAST(substr(source_file, 13, 10) AS DATE) AS known_from FROM p
      WHERE regexp_full_match(substr(source_file, 13, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
o AS (SELECT * FROM d WHERE known_from IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY xchange, stock_symbol, trade_date, known_from
                                 ORDER BY feed DESC, source_file DESC, line_no DESC) = 1),
h AS (SELECT xchange, stock_symbol, CAST(trade_date AS DATE) AS trade_date, opening_price, high_price, low_price, closing_price,
             stock_volume, adjusted_close, known_from,
             lead(known_from) OVER (PARTITION BY xchange, stock_symbol, trade_date ORDER BY known_from) AS known_until FROM o)"""
PRICE_AS_KNOWN_ON_SQL = f"WITH {_HISTORY} SELECT * FROM h"

RATING_REVISIONS_SQL = f"""WITH {_HISTORY},
days AS (SELECT DISTINCT known_from AS file_day FROM h),
k AS (SELECT file_day, stock_symbol, year(trade_date) AS year, max(closing_price) - min(closing_price) AS spread, avg(CAST(closing_price AS DOUBLE)) AS mean
      FROM days JOIN h ON known_from <= file_day AND (known_until IS NULL OR known_until > file_day) GROUP BY ALL),
r AS (SELECT file_day, stock_symbol, year, CASE WHEN mean <> 0 THEN
        CAST(greatest(0, 11 - greatest(1, ceil(CAST(spread AS DOUBLE) / mean * 100 / 5))) AS INTEGER) END AS new_prating FROM k),
l AS (SELECT *, lag(new_prating) OVER (PARTITION BY stock_symbol, year ORDER BY file_day) AS old_prating FROM r)
SELECT file_day, stock_symbol, year, old_prating, new_prating FROM l WHERE old_prating IS DISTINCT FROM new_prating"""

DATABASE_IMPORT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count({column}) AS filled_count FROM {table}"
    for table, columns in (
        ("daily_price", "xchange stock_symbol trade_date opening_price high_price low_price closing_price stock_volume adjusted_close"),
        ("dividends", "xchange stock_symbol div_date dividend"),
    )
    for column in columns.split()
)
