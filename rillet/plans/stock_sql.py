"""Reference SQL for the stock jobs, written for DuckDB over views named after the tables.

Tests run these next to the Spark plans and compare the results row for row.
Each constant is named for what it computes.
"""

_PRICE_YEAR = """
price_year AS (
  SELECT stock_symbol, substr(CAST(trade_date AS VARCHAR), 1, 4) AS year, closing_price
  FROM {prices})"""

_DIVIDEND_YEAR = """
dividend_year AS (
  SELECT stock_symbol, substr(CAST(div_date AS VARCHAR), 1, 4) AS year, dividend
  FROM {dividends})"""

_PRICE_STATS = """
price_stats AS (
  SELECT stock_symbol, year,
         CAST(max(closing_price) - min(closing_price) AS FLOAT) AS variance,
         avg(CAST(closing_price AS DOUBLE)) AS avg_closing_price,
         CASE WHEN avg(CAST(closing_price AS DOUBLE)) <> 0
              THEN CAST(CAST(max(closing_price) - min(closing_price) AS FLOAT) AS DOUBLE)
                   / avg(CAST(closing_price AS DOUBLE)) * 100.0 END AS per_variance
  FROM price_year GROUP BY stock_symbol, year)"""

_DIVIDEND_TOTAL = """
dividend_total AS (
  SELECT stock_symbol, year, sum(CAST(dividend AS DOUBLE)) AS final_dividend
  FROM dividend_year GROUP BY stock_symbol, year)"""

_PRICE_RATING = """
price_rating AS (
  SELECT stock_symbol, year,
    CAST(CASE WHEN per_variance <= 5 THEN 10 WHEN per_variance <= 10 THEN 9
         WHEN per_variance <= 15 THEN 8 WHEN per_variance <= 20 THEN 7
         WHEN per_variance <= 25 THEN 6 WHEN per_variance <= 30 THEN 5
         WHEN per_variance <= 35 THEN 4 WHEN per_variance <= 40 THEN 3
         WHEN per_variance <= 45 THEN 2 WHEN per_variance <= 50 THEN 1
         WHEN per_variance IS NOT NULL THEN 0 END AS INTEGER) AS prating
  FROM price_stats)"""

_DIVIDEND_RATING = """
dividend_rating AS (
  SELECT stock_symbol, year,
    CAST(CASE WHEN final_dividend >= CAST(1.0 AS DOUBLE) THEN 10
         WHEN final_dividend >= CAST(0.9 AS DOUBLE) THEN 9
         WHEN final_dividend >= CAST(0.8 AS DOUBLE) THEN 8
         WHEN final_dividend >= CAST(0.7 AS DOUBLE) THEN 7
         WHEN final_dividend >= CAST(0.6 AS DOUBLE) THEN 6
         WHEN final_dividend >= CAST(0.5 AS DOUBLE) THEN 5
         WHEN final_dividend >= CAST(0.4 AS DOUBLE) THEN 4
         WHEN final_dividend >= CAST(0.3 AS DOUBLE) THEN 3
         WHEN final_dividend >= CAST(0.2 AS DOUBLE) THEN 2
         WHEN final_dividend >= CAST(0.1 AS DOUBLE) THEN 1
         WHEN final_dividend IS NOT NULL THEN 0 END AS INTEGER) AS drating
  FROM dividend_total)"""

_FULL_JOIN = """
rating_full_join AS (
  SELECT p.stock_symbol AS p_stock_symbol, p.year AS p_year, p.prating,
         d.stock_symbol AS d_stock_symbol, d.year AS d_year, d.drating
  FROM price_rating p FULL OUTER JOIN dividend_rating d
    ON p.stock_symbol = d.stock_symbol AND p.year = d.year)"""

_RATING = """
r AS (
  SELECT coalesce(p_stock_symbol, d_stock_symbol) AS stock_symbol,
         TRY_CAST(coalesce(p_year, d_year) AS INTEGER) AS year, prating, drating
  FROM rating_full_join)"""



def rating_ctes(prices: str = "daily_price", dividends: str = "dividends") -> str:
    """The CTE chain from two source relations to the rating table ``r`` (without WITH)."""
    return ",".join(
        [_PRICE_YEAR.format(prices=prices), _DIVIDEND_YEAR.format(dividends=dividends), _PRICE_STATS,
         _DIVIDEND_TOTAL, _PRICE_RATING, _DIVIDEND_RATING, _FULL_JOIN, _RATING]
    )


_ALL = "WITH " + rating_ctes()

PRICE_YEAR_SQL = _ALL + " SELECT * FROM price_year"
DIVIDEND_YEAR_SQL = _ALL + " SELECT * FROM dividend_year"
PRICE_STATS_SQL = _ALL + " SELECT * FROM price_stats"
DIVIDEND_TOTAL_SQL = _ALL + " SELECT * FROM dividend_total"
PRICE_RATING_SQL = _ALL + " SELECT * FROM price_rating"
DIVIDEND_RATING_SQL = _ALL + " SELECT * FROM dividend_rating"
RATING_FULL_JOIN_SQL = _ALL + " SELECT * FROM rating_full_join"
STOCK_RATING_SQL = _ALL + " SELECT * FROM r"

COUNT_RATINGS_SQL = _ALL + " SELECT CAST(count(*) AS BIGINT) AS n FROM r"
COUNT_PRICE_RATED_SQL = _ALL + " SELECT CAST(count(*) AS BIGINT) AS n FROM r WHERE prating IS NOT NULL"
COUNT_DIVIDEND_RATED_SQL = _ALL + " SELECT CAST(count(*) AS BIGINT) AS n FROM r WHERE drating IS NOT NULL"
COUNT_BOTH_RATED_SQL = (
    _ALL + " SELECT CAST(count(*) AS BIGINT) AS n FROM r WHERE prating IS NOT NULL AND drating IS NOT NULL"
)
REPORT_PRICE_RATED_SQL = _ALL + " SELECT * FROM r WHERE prating IS NOT NULL"
REPORT_DIVIDEND_RATED_SQL = _ALL + " SELECT * FROM r WHERE drating IS NOT NULL"
REPORT_BOTH_RATED_SQL = _ALL + " SELECT * FROM r WHERE prating IS NOT NULL AND drating IS NOT NULL"

_COUNTS = """
  CAST(count(*) AS BIGINT) AS total,
  CAST(count(prating) AS BIGINT) AS price_rated,
  CAST(count(drating) AS BIGINT) AS dividend_rated,
  CAST(count(*) FILTER (WHERE prating IS NOT NULL AND drating IS NOT NULL) AS BIGINT) AS both_rated"""

RATING_REPORT_SUMMARY_SQL = _ALL + " SELECT" + _COUNTS + " FROM r"
RATING_COUNTS_BY_YEAR_SQL = _ALL + " SELECT year," + _COUNTS + " FROM r GROUP BY year"

PREVIEW_ROWS_SQL = (
    _ALL + " SELECT * FROM r ORDER BY stock_symbol ASC NULLS FIRST, year ASC NULLS FIRST,"
    " prating ASC NULLS FIRST, drating ASC NULLS FIRST LIMIT 20"
)

SYMBOL_EXCHANGE_OVERLAP_SQL = """
SELECT stock_symbol, year, exchanges, trades FROM (
  SELECT stock_symbol, substr(CAST(trade_date AS VARCHAR), 1, 4) AS year,
         list_sort(list_distinct(list(xchange))) AS exchanges,
         CAST(count(*) AS BIGINT) AS trades
  FROM daily_price
  WHERE stock_symbol IS NOT NULL AND trade_date IS NOT NULL AND xchange IS NOT NULL
  GROUP BY 1, 2) WHERE len(exchanges) >= 2"""

GROUP_PRICES_SQL = """
SELECT stock_symbol, year,
       list({'stock_symbol': stock_symbol, 'year': year, 'closing_price': closing_price}
            ORDER BY closing_price ASC NULLS FIRST) AS prices
FROM (SELECT stock_symbol, substr(CAST(trade_date AS VARCHAR), 1, 4) AS year, closing_price
      FROM daily_price)
GROUP BY stock_symbol, year"""

GROUP_DIVIDENDS_SQL = """
SELECT stock_symbol, year,
       list({'stock_symbol': stock_symbol, 'year': year, 'dividend': dividend}
            ORDER BY dividend ASC NULLS FIRST) AS dividends
FROM (SELECT stock_symbol, substr(CAST(div_date AS VARCHAR), 1, 4) AS year, dividend
      FROM dividends)
GROUP BY stock_symbol, year"""

RATING_CHANGES_SQL = _ALL + """
SELECT stock_symbol, year, prating, drating,
       lag(year) OVER w AS previous_year,
       prating - lag(prating) OVER w AS prating_change,
       drating - lag(drating) OVER w AS drating_change
FROM r WHERE stock_symbol IS NOT NULL AND year IS NOT NULL
WINDOW w AS (PARTITION BY stock_symbol ORDER BY year)"""

SYMBOL_SPELLING_VARIANTS_SQL = """
SELECT canonical_symbol, year, spellings, trades FROM (
  SELECT upper(trim(stock_symbol)) AS canonical_symbol, substr(CAST(trade_date AS VARCHAR), 1, 4) AS year,
         list_sort(list_distinct(list(stock_symbol))) AS spellings, CAST(count(*) AS BIGINT) AS trades
  FROM daily_price WHERE stock_symbol IS NOT NULL AND trade_date IS NOT NULL
  GROUP BY 1, 2) WHERE len(spellings) >= 2"""

EXCHANGE_SHARE_BY_YEAR_SQL = """
SELECT year, xchange, trades, trades / sum(trades) OVER (PARTITION BY year) AS share FROM (
  SELECT substr(CAST(trade_date AS VARCHAR), 1, 4) AS year, xchange, CAST(count(*) AS BIGINT) AS trades
  FROM daily_price GROUP BY 1, 2)"""

STOCK_TOTAL_RETURN_SQL = """WITH d AS (
  SELECT stock_symbol, year(trade_date) AS year, trade_date, avg(closing_price::DOUBLE) AS price FROM daily_price
  WHERE stock_symbol IS NOT NULL AND trade_date IS NOT NULL AND closing_price > 0 AND isfinite(closing_price) GROUP BY ALL),
p AS (SELECT *, max(price) OVER (PARTITION BY stock_symbol, year ORDER BY trade_date) AS peak FROM d),
y AS (SELECT stock_symbol, year, arg_min(price, trade_date) AS first_price, arg_max(price, trade_date) AS last_price,
             max(1 - price / peak) AS max_drawdown FROM p GROUP BY ALL),
v AS (SELECT stock_symbol, year(div_date) AS year, sum(dividend::DOUBLE) AS paid FROM dividends
      WHERE isfinite(dividend) GROUP BY ALL)
SELECT stock_symbol, CAST(year AS INT) AS year, first_price, last_price, coalesce(paid, 0) AS dividends,
       (last_price + coalesce(paid, 0)) / first_price - 1 AS total_return, max_drawdown
FROM y LEFT JOIN v USING (stock_symbol, year)"""

RATING_BACKTEST_SQL = f"""WITH r AS ({STOCK_RATING_SQL}), t AS ({STOCK_TOTAL_RETURN_SQL}),
k AS (SELECT 'price' AS rating_kind, prating AS rating, stock_symbol, year FROM r
      UNION ALL SELECT 'dividend', drating, stock_symbol, year FROM r)
SELECT rating_kind, rating, count(*) AS stock_years, count(t.year) AS followed,
       avg(total_return) AS mean_return, avg(max_drawdown) AS mean_drawdown
FROM k LEFT JOIN t ON t.stock_symbol = k.stock_symbol AND t.year = k.year + 1
WHERE rating IS NOT NULL AND k.stock_symbol IS NOT NULL AND k.year IS NOT NULL GROUP BY 1, 2"""

_DAY_PRICES = """quoted AS (
  SELECT stock_symbol, trade_date AS price_date, avg(CAST(closing_price AS DOUBLE)) AS price FROM daily_price
  WHERE stock_symbol IS NOT NULL AND trade_date <> DATE '1900-01-01' AND closing_price > 0 AND isfinite(closing_price) GROUP BY ALL)"""

DIVIDEND_YIELD_AT_PAYMENT_SQL = f"""WITH {_DAY_PRICES},
paid AS (SELECT stock_symbol, div_date, dividend FROM dividends
         WHERE stock_symbol IS NOT NULL AND div_date IS NOT NULL AND isfinite(dividend))
SELECT p.stock_symbol, div_date, dividend, price_date, price, CAST(dividend AS DOUBLE) / price AS dividend_yield
FROM paid p ASOF LEFT JOIN quoted q ON p.stock_symbol = q.stock_symbol AND p.div_date > q.price_date"""

TRADING_GAPS_SQL = """WITH days AS (
  SELECT DISTINCT stock_symbol, trade_date AS day FROM daily_price WHERE stock_symbol IS NOT NULL AND trade_date <> DATE '1900-01-01'
    AND closing_price IS NOT NULL AND NOT isnan(closing_price)),
life AS (SELECT stock_symbol, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY ALL),
market AS (SELECT day, row_number() OVER (ORDER BY day) AS number FROM (SELECT DISTINCT day FROM days)),
missing AS (
  SELECT stock_symbol, m.day, number - row_number() OVER (PARTITION BY stock_symbol ORDER BY m.day) AS run
  FROM life JOIN market m ON m.day BETWEEN first_day AND last_day ANTI JOIN days d ON d.stock_symbol = life.stock_symbol AND d.day = m.day)
SELECT stock_symbol, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days FROM missing GROUP BY stock_symbol, run"""


def _rated(high_less_low: str, mean: str) -> str:
    """The price rating as a CASE over the range in percent of the mean."""
    share = f"CAST(CAST({high_less_low} AS FLOAT) AS DOUBLE) / {mean} * 100"
    edges = " ".join(f"WHEN {share} <= {5 * n} THEN {11 - n}" for n in range(1, 11))
    return f"CAST(CASE WHEN {mean} = 0 THEN NULL {edges} ELSE 0 END AS INT)"


SUSPECT_PRICES_SQL = f"""WITH e AS (
  SELECT xchange, stock_symbol, trade_date, closing_price, year(trade_date) AS year, count(*) AS copies, sum(CAST(closing_price AS DOUBLE)) AS amount
  FROM daily_price WHERE stock_symbol IS NOT NULL AND trade_date IS NOT NULL AND isfinite(closing_price) GROUP BY ALL),
g AS (SELECT stock_symbol, year, {_rated("max(closing_price) - min(closing_price)", "(sum(amount) / sum(copies))")} AS prating
      FROM e GROUP BY ALL HAVING count(*) >= 3),
w AS (
  SELECT a.xchange, a.stock_symbol, a.trade_date, a.closing_price, a.year,
         {_rated("max(b.closing_price) - min(b.closing_price)", "(sum(b.amount) / sum(b.copies))")} AS prating_without
  FROM e a JOIN e b ON a.stock_symbol = b.stock_symbol AND a.year = b.year
    AND (a.xchange IS DISTINCT FROM b.xchange OR a.trade_date <> b.trade_date OR a.closing_price <> b.closing_price) GROUP BY ALL)
SELECT xchange, stock_symbol, trade_date, closing_price, prating, prating_without
FROM w JOIN g USING (stock_symbol, year) WHERE prating_without - prating >= 2"""

CO_MOVING_STOCKS_SQL = f"""WITH {_DAY_PRICES},
r AS (SELECT * FROM (
  SELECT stock_symbol, price_date, price / lag(price) OVER (PARTITION BY stock_symbol ORDER BY price_date) - 1 AS change FROM quoted) WHERE change IS NOT NULL),
c AS (SELECT a.stock_symbol AS stock_a, b.stock_symbol AS stock_b, count(*) AS days, corr(a.change, b.change) AS correlation
      FROM r a JOIN r b ON a.price_date = b.price_date AND a.stock_symbol < b.stock_symbol GROUP BY ALL
      HAVING count(*) >= 60 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT * FROM c WHERE correlation >= 0.7"""
