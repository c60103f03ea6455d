"""Every job with reference SQL returns exactly the SQL's rows (as a multiset).

Runs on the smallest tables and on the tables with nulls, repeated rows and
repeated keys.
"""

import pytest

from compare import assert_same, duck_rows, spark_rows
from rillet.plans import (
    file_sql,
    files,
    output_sql,
    outputs,
    score_sql,
    scores,
    stock,
    stock_sql,
    tweet_sql,
    tweets,
    word_sql,
    words,
)

CASES = {
    "stock_rating": (stock.publish_stock_rating, stock_sql.STOCK_RATING_SQL),
    "price_year": (stock.price_year, stock_sql.PRICE_YEAR_SQL),
    "dividend_year": (stock.dividend_year, stock_sql.DIVIDEND_YEAR_SQL),
    "price_stats": (stock.price_stats, stock_sql.PRICE_STATS_SQL),
    "dividend_total": (stock.dividend_total, stock_sql.DIVIDEND_TOTAL_SQL),
    "price_rating": (stock.price_rating, stock_sql.PRICE_RATING_SQL),
    "dividend_rating": (stock.dividend_rating, stock_sql.DIVIDEND_RATING_SQL),
    "rating_full_join": (stock.rating_full_join, stock_sql.RATING_FULL_JOIN_SQL),
    "group_prices": (stock.group_prices, stock_sql.GROUP_PRICES_SQL),
    "group_dividends": (stock.group_dividends, stock_sql.GROUP_DIVIDENDS_SQL),
    "symbol_exchange_overlap": (stock.symbol_exchange_overlap, stock_sql.SYMBOL_EXCHANGE_OVERLAP_SQL),
    "count_ratings": (stock.count_ratings, stock_sql.COUNT_RATINGS_SQL),
    "count_price_rated": (stock.count_price_rated, stock_sql.COUNT_PRICE_RATED_SQL),
    "count_dividend_rated": (stock.count_dividend_rated, stock_sql.COUNT_DIVIDEND_RATED_SQL),
    "count_both_rated": (stock.count_both_rated, stock_sql.COUNT_BOTH_RATED_SQL),
    "report_price_rated": (stock.report_price_rated, stock_sql.REPORT_PRICE_RATED_SQL),
    "report_dividend_rated": (stock.report_dividend_rated, stock_sql.REPORT_DIVIDEND_RATED_SQL),
    "report_both_rated": (stock.report_both_rated, stock_sql.REPORT_BOTH_RATED_SQL),
    "rating_report_summary": (stock.rating_report_summary, stock_sql.RATING_REPORT_SUMMARY_SQL),
    "rating_counts_by_year": (stock.rating_counts_by_year, stock_sql.RATING_COUNTS_BY_YEAR_SQL),
    "preview_rows": (stock.preview_rows, stock_sql.PREVIEW_ROWS_SQL),
    "rating_changes": (stock.rating_changes, stock_sql.RATING_CHANGES_SQL),
    "symbol_spelling_variants": (stock.symbol_spelling_variants, stock_sql.SYMBOL_SPELLING_VARIANTS_SQL),
    "exchange_share_by_year": (stock.exchange_share_by_year, stock_sql.EXCHANGE_SHARE_BY_YEAR_SQL),
    "keyvalue_scan": (scores.keyvalue_scan, score_sql.KEYVALUE_SCAN_SQL),
    "parse_score": (scores.parse_score, score_sql.PARSE_SCORE_SQL),
    "parse_age_score_text": (scores.parse_age_score_text, score_sql.PARSE_AGE_SCORE_TEXT_SQL),
    "parse_age_score_struct": (scores.parse_age_score_struct, score_sql.PARSE_AGE_SCORE_STRUCT_SQL),
    "malformed_records": (scores.malformed_records, score_sql.MALFORMED_RECORDS_SQL),
    "age_band": (scores.age_band, score_sql.AGE_BAND_SQL),
    "score_validation_report": (scores.score_validation_report, score_sql.SCORE_VALIDATION_REPORT_SQL),
    "avg_score_by_gender": (scores.avg_score_by_gender, score_sql.AVG_SCORE_BY_GENDER_SQL),
    "avg_score_by_band": (scores.avg_score_by_band, score_sql.AVG_SCORE_BY_BAND_SQL),
    "avg_score_by_band_struct": (scores.avg_score_by_band_struct, score_sql.AVG_SCORE_BY_BAND_STRUCT_SQL),
    "map_only_extract": (scores.map_only_extract, score_sql.MAP_ONLY_EXTRACT_SQL),
    "score_trend_by_age": (scores.score_trend_by_age, score_sql.SCORE_TREND_BY_AGE_SQL),
    "word_count": (words.word_count, word_sql.WORD_COUNT_SQL),
    "tokenize": (words.tokenize, word_sql.TOKENIZE_SQL),
    "top_words": (words.top_words, word_sql.TOP_WORDS_SQL),
    "word_totals": (words.word_totals, word_sql.WORD_TOTALS_SQL),
    "tweet_dedup": (tweets.tweet_dedup, tweet_sql.TWEET_DEDUP_SQL),
    "mention_count": (tweets.mention_count, tweet_sql.MENTION_COUNT_SQL),
    "player_mentions": (tweets.player_mentions, tweet_sql.PLAYER_MENTIONS_SQL),
    "hourly_mentions": (tweets.hourly_mentions, tweet_sql.HOURLY_MENTIONS_SQL),
    "delimited_scan_prices": (files.delimited_scan_prices, file_sql.DELIMITED_SCAN_PRICES_SQL),
    "delimited_scan_dividends": (files.delimited_scan_dividends, file_sql.DELIMITED_SCAN_DIVIDENDS_SQL),
    "price_line_rejects": (files.price_line_rejects, file_sql.PRICE_LINE_REJECTS_SQL),
    "dividend_line_rejects": (files.dividend_line_rejects, file_sql.DIVIDEND_LINE_REJECTS_SQL),
    "csv_to_jdbc": (files.csv_to_jdbc, file_sql.CSV_TO_JDBC_SQL),
    "jdbc_import": (files.jdbc_import, file_sql.JDBC_IMPORT_SQL),
    "jdbc_export": (files.jdbc_export, file_sql.JDBC_EXPORT_SQL),
    "external_table": (files.external_table, file_sql.EXTERNAL_TABLE_SQL),
    "managed_table": (files.managed_table, file_sql.MANAGED_TABLE_SQL),
    "stock_etl": (files.stock_etl, file_sql.STOCK_ETL_SQL),
    "stock_rating_upsert": (files.stock_rating_upsert, file_sql.STOCK_RATING_UPSERT_SQL),
    "text_scan": (outputs.text_scan, output_sql.TEXT_SCAN_SQL),
    "tsv_sink": (outputs.tsv_sink, output_sql.TSV_SINK_SQL),
    "keyvalue_sink": (outputs.keyvalue_sink, output_sql.KEYVALUE_SINK_SQL),
    "band_partitioned_sink": (outputs.band_partitioned_sink, output_sql.BAND_PARTITIONED_SINK_SQL),
    "sorted_output": (outputs.sorted_output, output_sql.SORTED_OUTPUT_SQL),
    "merge_join_keys": (outputs.merge_join_keys, output_sql.MERGE_JOIN_KEYS_SQL),
    "stock_total_return": (stock.stock_total_return, stock_sql.STOCK_TOTAL_RETURN_SQL),
    "rating_backtest": (stock.rating_backtest, stock_sql.RATING_BACKTEST_SQL),
    "player_pairs": (tweets.player_pairs, tweet_sql.PLAYER_PAIRS_SQL),
    "message_search_index": (tweets.message_search_index, tweet_sql.MESSAGE_SEARCH_INDEX_SQL),
    "late_price_corrections": (files.late_price_corrections, file_sql.LATE_PRICE_CORRECTIONS_SQL),
    "corrected_price_table": (files.corrected_price_table, file_sql.CORRECTED_PRICE_TABLE_SQL),
    "database_import": (files.database_import, file_sql.DATABASE_IMPORT_SQL),
    "price_as_known_on": (files.price_as_known_on, file_sql.PRICE_AS_KNOWN_ON_SQL),
    "rating_revisions": (files.rating_revisions, file_sql.RATING_REVISIONS_SQL),
    "dividend_yield_at_payment": (stock.dividend_yield_at_payment, stock_sql.DIVIDEND_YIELD_AT_PAYMENT_SQL),
    "trading_gaps": (stock.trading_gaps, stock_sql.TRADING_GAPS_SQL),
    "suspect_prices": (stock.suspect_prices, stock_sql.SUSPECT_PRICES_SQL),
    "co_moving_stocks": (stock.co_moving_stocks, stock_sql.CO_MOVING_STOCKS_SQL),
    "score_standings": (scores.score_standings, score_sql.SCORE_STANDINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(spark_rows(job(spark, odd_dir)), duck_rows(sql, odd_dir))


@pytest.mark.parametrize("name", ["stock_rating", "avg_score_by_band", "word_count", "player_mentions",
                                  "price_line_rejects", "stock_etl", "price_as_known_on", "rating_revisions",
                                  "dividend_yield_at_payment", "trading_gaps", "score_standings", "suspect_prices",
                                  "co_moving_stocks"])
def test_matches_sql_on_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(spark_rows(job(spark, small_dir)), duck_rows(sql, small_dir))


def test_result_schemas(spark, small_dir):
    expected = {
        "stock_rating": "stock_symbol:string,year:int,prating:int,drating:int",
        "price_stats": "stock_symbol:string,year:string,variance:float,avg_closing_price:double,"
                       "per_variance:double",
        "avg_score_by_gender": "gender:string,avg_score:float",
        "avg_score_by_band": "band:int,gender:string,avg_score:float",
        "word_count": "word:string,count:bigint",
        "tokenize": "pos:int,word:string",
        "top_words": "rank:int,word:string,count:bigint",
        "hourly_mentions": "hour:timestamp,tag:string,mentions:bigint",
        "delimited_scan_prices": "source_file:string,line_no:bigint,xchange:string,stock_symbol:string,"
                                 "trade_date:string,opening_price:float,high_price:float,low_price:float,"
                                 "closing_price:float,stock_volume:bigint,adjusted_close:float",
    }
    for name, schema in expected.items():
        df = CASES[name][0](spark, small_dir)
        assert ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields) == schema, name
