"""Loading, importing and publishing jobs: delimited files, JDBC tables, catalog tables.

The relational database in these jobs is given by a JDBC URL. When no URL is
passed, each call creates its own in-process Derby database, reachable only
from the job's JVM (a local-mode stand-in for a real server).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.operators import corrections
from rillet.operators import ratings as rt
from rillet.operators import reports as rp
from rillet.operators import upsert as up
from rillet.plans.stock import dividends, prices, rating_table
from rillet.session import checkpoint_root, run_dir, unique_name
from rillet.sources import catalog, jdbc
from rillet.sources.delimited import (
    DIVIDEND_LAYOUT,
    PRICE_LAYOUT,
    Layout,
    classify_lines,
    parse_lines,
)
from rillet.sources.sinks import write_parquet, write_tsv
from rillet.sources.tables import read_table

PRICE_SCHEMA = (
    "xchange STRING, stock_symbol STRING, trade_date DATE, opening_price FLOAT, high_price FLOAT, "
    "low_price FLOAT, closing_price FLOAT, stock_volume BIGINT, adjusted_close FLOAT"
)
DIVIDEND_SCHEMA = "xchange STRING, stock_symbol STRING, div_date DATE, dividend FLOAT"


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_lines")


def dividend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dividend_lines")


def new_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price file lines as daily_price rows: dates typed, blank lines skipped, the rest kept."""
    return parse_lines(price_lines(spark, data_dir), PRICE_LAYOUT, typed_dates=True, keep=())


def new_dividend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend file lines as dividends rows: dates typed, blank lines skipped, the rest kept."""
    return parse_lines(dividend_lines(spark, data_dir), DIVIDEND_LAYOUT, typed_dates=True, keep=())


def delimited_scan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(price_lines(spark, data_dir), PRICE_LAYOUT)


def delimited_scan_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(dividend_lines(spark, data_dir), DIVIDEND_LAYOUT)


def _quarantine(spark: SparkSession, lines: DataFrame, layout: Layout, label: str,
                out_dir: str | None) -> DataFrame:
    """Classify every line once and write it to ``<out>/lines/status=loaded`` (parsed, passing
    lines) or ``<out>/lines/status=quarantine`` (line and reason), in one scan and one write;
    then write the counts per reason to ``<out>/reason_counts``. Returns the quarantined lines.

    Reading one status back prunes to its folder, and Parquet column pruning
    reads only that side's columns.
    """
    target = out_dir or run_dir(spark, label)
    status = F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantine"))
    classified = classify_lines(lines, layout).withColumn("status", status)
    classified.write.mode("errorifexists").partitionBy("status").parquet(f"{target}/lines")
    stored = spark.read.parquet(f"{target}/lines")
    quarantined = stored.where(F.col("status") == "quarantine").select("source_file", "line_no", "line", "reason")
    write_parquet(quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")), f"{target}/reason_counts")
    return quarantined


def loaded_lines(spark: SparkSession, out_dir: str, layout: Layout) -> DataFrame:
    """The passing, parsed lines stored by a quarantine job under ``out_dir``."""
    stored = spark.read.parquet(f"{out_dir}/lines")
    return stored.where(F.col("status") == "loaded").select("source_file", "line_no", *layout.names)


def price_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _quarantine(spark, price_lines(spark, data_dir), PRICE_LAYOUT, "price_line_rejects", out_dir)


def dividend_line_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _quarantine(spark, dividend_lines(spark, data_dir), DIVIDEND_LAYOUT, "dividend_line_rejects", out_dir)


def csv_to_jdbc(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "daily_price",
                driver: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Append the parsed price file lines to the database price table; return the appended rows.

    ``properties`` holds connection properties such as user and password.
    Without a URL a fresh in-process database with an empty price table is used.
    """
    checkpoint_root(spark)
    rows = new_price_rows(spark, data_dir).checkpoint()
    if url is None:
        url, driver = jdbc.derby_memory_url(unique_name("prices")), jdbc.DERBY_DRIVER
        jdbc.create_table(spark.createDataFrame([], PRICE_SCHEMA), url, table, driver)
    jdbc.append_table(rows, url, table, driver, properties)
    return rows


def _load_source_tables(spark: SparkSession, data_dir: str, url: str, driver: str | None,
                        price_table: str = "daily_price", dividend_table: str = "dividends") -> None:
    """Create the database price and dividend tables from the Parquet tables (parallel writers)."""
    props = {"driver": driver} if driver else {}
    prices(spark, data_dir).select(*[c.split()[0] for c in PRICE_SCHEMA.split(",")]).write.jdbc(
        url, price_table, mode="errorifexists", properties=props
    )
    dividends(spark, data_dir).select(*[c.split()[0] for c in DIVIDEND_SCHEMA.split(",")]).write.jdbc(
        url, dividend_table, mode="errorifexists", properties=props
    )


def jdbc_import(spark: SparkSession, data_dir: str, tasks: int = 1, out_dir: str | None = None, url: str | None = None,
                table: str = "daily_price", driver: str | None = None,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Copy the whole price table from the database to comma-separated files and read them back.

    ``url``, ``table``, ``driver`` and ``properties`` (user, password, ...)
    name a database table with the columns of ``daily_price``. Without a URL
    the table is first loaded from ``daily_price`` into a fresh in-process
    database. ``tasks`` parallel readers split on trade_date.
    """
    own_database = url is None
    if own_database:
        url, driver = jdbc.derby_memory_url(unique_name("source")), jdbc.DERBY_DRIVER
        _load_source_tables(spark, data_dir, url, driver, table)
    target = out_dir or run_dir(spark, "jdbc_import")
    imported = jdbc.import_to_text(spark, url, table, target, PRICE_SCHEMA, tasks, "trade_date", driver, properties)
    if own_database:
        jdbc.drop_derby_memory(spark, url)
    return imported


def jdbc_export(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "stock_rating",
                driver: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Append the rating rows to a database table (all or nothing) and read the table back."""
    ratings = rating_table(spark, data_dir)
    if url is None:
        url, driver = jdbc.derby_memory_url(unique_name("ratings")), jdbc.DERBY_DRIVER
        jdbc.create_table(ratings, url, table, driver)
    jdbc.append_table(ratings, url, table, driver, properties)
    return jdbc.read_table(spark, url, table, driver=driver, properties=properties)


def external_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   db: str | None = None, table: str = "stock_rating") -> DataFrame:
    """Publish the ratings as tab-separated text and register a catalog table over the folder."""
    target = out_dir or run_dir(spark, "external_table")
    write_tsv(rating_table(spark, data_dir), f"{target}/stock_rating")
    db = db or unique_name("ratings_db")
    catalog.create_database(spark, db, f"{target}/warehouse")
    return catalog.register_tsv_table(spark, db, table, f"{target}/stock_rating")


def managed_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert the ratings into a catalog-owned table of a new database, read back, drop both."""
    target = out_dir or run_dir(spark, "managed_table")
    return catalog.managed_table_roundtrip(
        spark, rating_table(spark, data_dir), unique_name("ratings_db"), "stock_rating", f"{target}/warehouse"
    )


def stock_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None, url: str | None = None,
              driver: str | None = None, db: str | None = None, tasks: int | None = None,
              price_table: str = "daily_price", dividend_table: str = "dividends",
              rating_table_name: str = "stock_rating", properties: dict[str, str] | None = None) -> DataFrame:
    """The whole stock job, from raw files to reports.

    1. append the parsed price and dividend file lines to the source tables;
    2. import both tables whole to comma-separated folders;
    3. rate each stock per year from the imported text and publish the
       ratings as tab-separated text;
    4. register an external catalog table over that folder if missing;
    5. write the seven reports (four counts, three listings).

    ``data_dir`` holds the incoming ``price_lines`` and ``dividend_lines``;
    ``url``/``driver`` name the database and ``price_table``/``dividend_table``
    its source tables; ``rating_table_name`` is the catalog table registered
    in ``db``. Without a URL, the source tables are created in a fresh
    in-process database from the ``daily_price`` and ``dividends`` tables of
    ``data_dir``. ``tasks`` parallel readers split each import on its date
    column, by default as many as the session runs at once; ``properties``
    holds connection properties. Outputs go under ``out_dir``: ``import/``, ``stock_rating/``,
    ``reports/<name>/``. Returns the ratings.
    """
    target = out_dir or run_dir(spark, "stock_etl")
    own_database, tasks = url is None, tasks or spark.sparkContext.defaultParallelism
    if own_database:
        url, driver = jdbc.derby_memory_url(unique_name("source")), jdbc.DERBY_DRIVER
        _load_source_tables(spark, data_dir, url, driver, price_table, dividend_table)
    jdbc.append_table(new_price_rows(spark, data_dir), url, price_table, driver, properties)
    jdbc.append_table(new_dividend_rows(spark, data_dir), url, dividend_table, driver, properties)
    imported_prices = jdbc.import_to_text(spark, url, price_table, f"{target}/import/{price_table}", PRICE_SCHEMA,
                                          tasks, "trade_date", driver, properties)
    imported_dividends = jdbc.import_to_text(spark, url, dividend_table, f"{target}/import/{dividend_table}",
                                             DIVIDEND_SCHEMA, tasks, "div_date", driver, properties)
    if own_database:
        jdbc.drop_derby_memory(spark, url)
    checkpoint_root(spark)
    ratings = rt.stock_rating(imported_prices, imported_dividends).checkpoint(eager=True)
    write_tsv(ratings, f"{target}/stock_rating")
    db = db or unique_name("stock_db")
    catalog.create_database(spark, db, f"{target}/warehouse")
    table = catalog.register_tsv_table(spark, db, rating_table_name, f"{target}/stock_rating")
    reports = {
        "count_ratings": rp.count_rows(table),
        "count_price_rated": rp.count_rows(rp.rated(table, price=True)),
        "report_price_rated": rp.rated(table, price=True),
        "count_dividend_rated": rp.count_rows(rp.rated(table, dividend=True)),
        "report_dividend_rated": rp.rated(table, dividend=True),
        "count_both_rated": rp.count_rows(rp.rated(table, price=True, dividend=True)),
        "report_both_rated": rp.rated(table, price=True, dividend=True),
    }
    for name, report in reports.items():
        write_tsv(report, f"{target}/reports/{name}")
    return ratings


def stock_rating_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the rating table from the source tables, upsert the new file rows, return the table."""
    target = out_dir or run_dir(spark, "stock_rating_upsert")
    path = f"{target}/stock_rating"
    up.write_rating_table(rating_table(spark, data_dir), path)
    up.upsert_ratings(
        spark, path, prices(spark, data_dir), dividends(spark, data_dir),
        new_price_rows(spark, data_dir), new_dividend_rows(spark, data_dir),
    )
    return up.read_rating_table(spark, path)


def late_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each day's price files correct earlier days."""
    return corrections.late_price_corrections(read_table(spark, data_dir, "price_update_lines"))


def corrected_price_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the prices of the first files, merge the later files into them, return the current prices."""
    target = out_dir or run_dir(spark, "corrected_price_table")
    corrections.apply_price_lines(spark, target, price_lines(spark, data_dir), 0)
    return corrections.apply_price_lines(spark, target, read_table(spark, data_dir, "price_update_lines"), 1)


def price_as_known_on(spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the history of all prices through the first and the later files; return it, or the prices known on ``as_of``."""
    target = out_dir or run_dir(spark, "price_as_known_on")
    corrections.add_to_history(spark, target, price_lines(spark, data_dir), 0)
    corrections.add_to_history(spark, target, read_table(spark, data_dir, "price_update_lines"), 1)
    return corrections.price_history(spark, target, as_of)


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a yearly price rating that newly delivered files made."""
    return corrections.rating_revisions(price_as_known_on(spark, data_dir))


def _digest(table: DataFrame) -> tuple:
    """Row count and an order-free hash of all rows, nulls told apart by column."""
    columns = [F.col(c) for c in table.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return tuple(table.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first())


def database_import(spark: SparkSession, data_dir: str, url: str | None = None, driver: str | None = None,
                    user: str | None = None, password: str | None = None, price_table: str = "daily_price",
                    dividend_table: str = "dividends", tasks: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Copy the price and dividend tables of a database to text folders and count what arrived.

    Returns (table_name, column_name, row_count, filled_count) per column of
    the copies. Fails if a folder exists or a copy's rows differ from its
    source. Without a URL a fresh in-process database is filled from the
    tables of ``data_dir``.
    """
    own_database, tasks = url is None, tasks or spark.sparkContext.defaultParallelism
    if own_database:
        url, driver = jdbc.derby_memory_url(unique_name("source")), jdbc.DERBY_DRIVER
        _load_source_tables(spark, data_dir, url, driver, price_table, dividend_table)
    properties = {k: v for k, v in (("user", user), ("password", password)) if v is not None}
    target, counts = out_dir or run_dir(spark, "database_import"), []
    for table, schema, split in ((price_table, PRICE_SCHEMA, "trade_date"), (dividend_table, DIVIDEND_SCHEMA, "div_date")):
        copy = jdbc.import_to_text(spark, url, table, f"{target}/{table}", schema, tasks, split, driver, properties)
        source = jdbc.read_table(spark, url, table, tasks, split, driver, properties).select(*copy.columns)
        if _digest(source) != _digest(copy):
            raise ValueError(f"the copy of {table} differs from its source")
        filled = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled_count")) for c in copy.columns]
        counts.append(
            copy.agg(F.count(F.lit(1)).alias("row_count"), F.array(*filled).alias("columns"))
            .select(F.lit(table.lower()).alias("table_name"), "row_count", F.inline("columns"))
            .select("table_name", "column_name", "row_count", "filled_count")
        )
    if own_database:
        jdbc.drop_derby_memory(spark, url)
    return counts[0].union(counts[1])
