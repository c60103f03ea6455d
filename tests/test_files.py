"""Round trips through files, databases and the catalog, checked on bytes and layout."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from rillet.operators import ratings as rt
from rillet.operators import upsert as up
from rillet.plans import files, scores, stock, words
from rillet.session import run_dir
from rillet.sources.sinks import write_tsv


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _lines(spark, values, name="x.csv"):
    return spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(values)], "source_file string, "
                                 "line_no bigint, value string")


def test_tsv_bytes_and_fail_if_exists(spark):
    df = spark.createDataFrame([("A ", 2001, None, 3), (None, None, 1, None)], "s string, y int, p int, d int")
    target = run_dir(spark, "tsv")
    write_tsv(df.coalesce(1), target)
    path = _local(target)
    assert os.path.exists(f"{path}/_SUCCESS")
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    assert sorted(text.splitlines()) == sorted(["A \t2001\t\t3", "\t\t1\t"])
    with pytest.raises(Exception):
        write_tsv(df, target)


def test_word_count_files_sorted_by_bytes(spark, small_dir):
    target = run_dir(spark, "wc")
    words.word_count(spark, small_dir, out_dir=target, files=1)
    (part,) = glob.glob(f"{_local(target)}/part-*")
    keys = [ln.split("\t")[0].encode("utf-8") for ln in open(part, encoding="utf-8").read().split("\n") if ln]
    assert keys == sorted(keys)


def test_gender_shards_hold_each_gender_once(spark, small_dir):
    target = run_dir(spark, "gender")
    result = scores.avg_score_by_gender(spark, small_dir, out_dir=target)
    parts = sorted(glob.glob(f"{_local(target)}/result/part-*"))
    seen = []
    for p in parts:
        keys = [ln.split("\t")[0] for ln in open(p, encoding="utf-8").read().split("\n") if ln]
        assert keys == sorted(keys)
        seen.extend(keys)
    assert len(seen) == len(set(seen)) == result.count()
    assert os.path.exists(f"{_local(target)}/result/_SUCCESS")
    assert spark.read.parquet(f"{target}/skipped").count() > 0


def test_band_folders(spark, small_dir):
    target = run_dir(spark, "bands")
    result = scores.avg_score_by_band_struct(spark, small_dir, out_dir=target)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{_local(target)}/result/band=*"))
    assert folders == sorted({f"band={r['band']}" for r in result.collect()})


def test_map_only_extract_keeps_input_order(spark):
    lines = spark.createDataFrame([(f"m,n,{20 + i},{i}",) for i in range(50)] + [("bad",)], "value string")
    from rillet.operators import scores as sc
    from rillet.sources.sinks import write_tsv as w

    target = run_dir(spark, "extract")
    w(sc.extract_records(lines.coalesce(1)), target)
    (part,) = glob.glob(f"{_local(target)}/part-*")
    assert [int(ln.split("\t")[2]) for ln in open(part).read().split("\n") if ln] == list(range(50))


def test_jdbc_import_parallel_readers_same_rows(spark, small_dir):
    one = sorted(map(tuple, files.jdbc_import(spark, small_dir, tasks=1).collect()), key=repr)
    three = sorted(map(tuple, files.jdbc_import(spark, small_dir, tasks=3).collect()), key=repr)
    assert one == three
    assert len(one) == spark.read.parquet(f"{small_dir}/daily_price.parquet").count()


def test_managed_table_drop_deletes_files(spark, small_dir):
    target = run_dir(spark, "managed")
    rows = files.managed_table(spark, small_dir, out_dir=target)
    assert rows.count() == stock.rating_table(spark, small_dir).count()
    assert not glob.glob(f"{_local(target)}/warehouse/*/part-*")


def test_upsert_replaces_touched_rows_only_and_is_idempotent(spark, small_dir):
    prices = spark.read.parquet(f"{small_dir}/daily_price.parquet")
    dividends = spark.read.parquet(f"{small_dir}/dividends.parquet")
    new_p = files.new_price_rows(spark, small_dir)
    new_d = files.new_dividend_rows(spark, small_dir)
    target = run_dir(spark, "upsert")
    path = f"{target}/t"
    before = rt.stock_rating(prices, dividends)
    up.write_rating_table(before, path)
    up.upsert_ratings(spark, path, prices, dividends, new_p, new_d)
    first = sorted(map(tuple, up.read_rating_table(spark, path).collect()), key=repr)
    expected = sorted(map(tuple, rt.stock_rating(prices.unionByName(new_p), dividends.unionByName(new_d))
                          .collect()), key=repr)
    assert first == expected
    touched_years = {r[0] for r in new_p.select(F.substring(F.col("trade_date").cast("string"), 1, 4)).collect()}
    untouched = before.where(~F.col("year").cast("string").isin([y for y in touched_years if y]) &
                             F.col("year").isNotNull())
    assert untouched.exceptAll(up.read_rating_table(spark, path)).count() == 0
    up.upsert_ratings(spark, path, prices, dividends, new_p, new_d)
    again = sorted(map(tuple, up.read_rating_table(spark, path).collect()), key=repr)
    assert again == first


def test_stock_etl_publishes_table_imports_and_reports(spark, small_dir):
    target = run_dir(spark, "etl")
    ratings = files.stock_etl(spark, small_dir, out_dir=target, db="etl_test_db", tasks=2,
                              rating_table_name="ratings")
    base = _local(target)
    for folder in ["import/daily_price", "import/dividends", "stock_rating"]:
        assert os.path.exists(f"{base}/{folder}/_SUCCESS"), folder
    reports = sorted(os.path.basename(p) for p in glob.glob(f"{base}/reports/*"))
    assert reports == sorted(["count_ratings", "count_price_rated", "report_price_rated", "count_dividend_rated",
                              "report_dividend_rated", "count_both_rated", "report_both_rated"])
    n = ratings.count()
    assert spark.table("etl_test_db.ratings").count() == n
    counted = spark.read.csv(f"{target}/reports/count_ratings", sep="\t").first()[0]
    assert int(counted) == n
    with pytest.raises(Exception):
        files.stock_etl(spark, small_dir, out_dir=target, db="etl_test_db")


def test_sharded_sink_puts_each_gender_in_one_ordered_shard(spark, small_dir):
    from rillet.plans import outputs

    rows = outputs.sharded_sink(spark, small_dir).collect()
    shard_of = {}
    for r in rows:
        assert shard_of.setdefault(r["gender"], r["shard"]) == r["shard"]
    by_shard = sorted(shard_of.items(), key=lambda kv: (kv[1], (kv[0] or "").encode()))
    genders = [(g or "").encode() for g, _ in by_shard]
    assert genders == sorted(genders)
    assert set(shard_of.values()) <= {0, 1}
