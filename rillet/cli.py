"""Run one job from the command line and store its result.

    spark-submit --py-files rillet.zip rillet/cli.py stock_rating /data/stocks /out/ratings
    python -m rillet word_count /data/text /out/words --format csv

The job reads its tables from DATA_DIR; its result DataFrame is written to
OUTPUT (Parquet by default), failing if OUTPUT exists. Jobs that publish
files of their own also write them under the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library by name."""
    from rillet.plans import files, models, outputs, scores, stock, tweets, words
    from rillet.streaming import counts, messages, prices

    table: dict[str, Callable[[SparkSession, str], DataFrame]] = {"stock_rating": stock.publish_stock_rating}
    for module, names in [
        (stock, ["price_year", "dividend_year", "price_stats", "dividend_total", "price_rating", "dividend_rating",
                 "rating_full_join", "group_prices", "group_dividends", "symbol_exchange_overlap", "count_ratings",
                 "count_price_rated", "count_dividend_rated", "count_both_rated", "report_price_rated",
                 "report_dividend_rated", "report_both_rated", "rating_report_summary", "rating_counts_by_year",
                 "preview_rows", "approx_distinct_symbols_by_year", "approx_per_variance_quantiles",
                 "rating_changes", "symbol_spelling_variants", "exchange_share_by_year", "stock_total_return", "rating_backtest",
                 "dividend_yield_at_payment", "trading_gaps"]),
        (scores, ["keyvalue_scan", "parse_score", "parse_age_score_text", "parse_age_score_struct",
                  "malformed_records", "age_band", "score_validation_report", "avg_score_by_gender",
                  "avg_score_by_band", "avg_score_by_band_struct", "map_only_extract",
                  "approx_median_score_by_band", "score_trend_by_age", "score_standings"]),
        (words, ["word_count", "tokenize", "top_words", "word_totals", "approx_distinct_words"]),
        (tweets, ["tweet_dedup", "mention_count", "player_mentions", "hourly_mentions", "approx_top_hashtags",
                  "player_pairs", "player_conversations", "message_search_index", "influential_handles"]),
        (files, ["delimited_scan_prices", "delimited_scan_dividends", "price_line_rejects", "dividend_line_rejects",
                 "csv_to_jdbc", "jdbc_import", "jdbc_export", "external_table", "managed_table", "stock_etl",
                 "stock_rating_upsert", "late_price_corrections", "corrected_price_table", "price_as_known_on",
                 "rating_revisions", "database_import"]),
        (counts, ["streaming_word_count", "streaming_avg_score_by_gender"]),
        (messages, ["streaming_player_mentions", "streaming_hourly_mentions", "streaming_tweet_dedup"]),
        (prices, ["streaming_price_ingest", "streaming_stock_rating"]),
        (models, ["tweet_lang_model", "stock_clusters", "rating_forecast"]),
        (outputs, ["text_scan", "tsv_sink", "keyvalue_sink", "sharded_sink", "band_partitioned_sink",
                   "sorted_output", "merge_join_keys"]),
    ]:
        for name in names:
            table[name] = getattr(module, name)
    return table


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="rillet", description="Run one rillet job over a data folder.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the input tables, one Parquet file or folder per table")
    parser.add_argument("output", help="where to write the job's result (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rillet-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
