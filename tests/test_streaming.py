"""Streaming jobs fed in several files and restarted from their checkpoints.

The table is cut into consecutive slices written as separate files of a
landing folder; the job runs after the first slices arrive and again after
the rest (resuming from its checkpoint), and the final result must equal the
batch job on the whole table.
"""

import glob
import os
import shutil

import pytest
from pyspark.sql import Window, functions as F

from compare import assert_same, spark_rows
from rillet.operators import ratings as rt
from rillet.operators import scores as sc
from rillet.operators import tweets as tw
from rillet.operators import words as wd
from rillet.session import run_dir
from rillet.streaming import counts, messages, prices


def _slices(spark, path, parts):
    df = spark.read.parquet(path)
    ordered = df.withColumn("_i", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
    n = df.count()
    bounds = [round(n * k / parts) for k in range(parts + 1)]
    return [ordered.where((F.col("_i") > lo) & (F.col("_i") <= hi)).drop("_i") for lo, hi in zip(bounds, bounds[1:])]


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _land(spark, path, parts=4):
    """Cut the table into ``parts`` files; return (landing folder, function landing slice k).

    Each slice is written once to a staging folder and its single part file
    is copied into the landing folder, as an arriving file would be.
    """
    landing = _local(run_dir(spark, "landing"))
    os.makedirs(landing)
    staged = []
    for k, part in enumerate(_slices(spark, path, parts)):
        stage = run_dir(spark, "stage")
        part.coalesce(1).write.parquet(stage)
        (file,) = glob.glob(f"{_local(stage)}/part-*.parquet")
        staged.append(file)

    def land(k):
        shutil.copy(staged[k], f"{landing}/slice-{k:02d}.parquet")

    return landing, land


def _run_in_two_steps(spark, job, path, parts=4, **kw):
    landing, land = _land(spark, path, parts)
    out = run_dir(spark, "stream")
    land(0)
    land(1)
    job(spark, None, out_dir=out, source=landing, max_files=1, **kw)
    land(2)
    land(3)
    return job(spark, None, out_dir=out, source=landing, max_files=1, **kw)


def test_streaming_word_count(spark, small_dir):
    got = _run_in_two_steps(spark, counts.streaming_word_count, f"{small_dir}/text_lines.parquet")
    expected = wd.word_count(spark.read.parquet(f"{small_dir}/text_lines.parquet"))
    assert_same(spark_rows(got), spark_rows(expected))


def test_streaming_avg_score(spark, small_dir):
    got = _run_in_two_steps(spark, counts.streaming_avg_score_by_gender, f"{small_dir}/score_lines.parquet")
    expected = sc.avg_score_by_gender(spark.read.parquet(f"{small_dir}/score_lines.parquet"))
    assert_same(spark_rows(got), spark_rows(expected))


@pytest.mark.parametrize("job,batch", [
    (messages.streaming_player_mentions, tw.player_mentions),
    (messages.streaming_hourly_mentions, tw.hourly_mentions),
    (messages.streaming_tweet_dedup, tw.dedup_messages),
])
def test_streaming_messages(spark, odd_dir, job, batch):
    path = f"{odd_dir}/tweets.parquet"
    got = _run_in_two_steps(spark, job, path)
    assert_same(spark_rows(got), spark_rows(batch(spark.read.parquet(path))))


def test_streaming_stock_rating(spark, odd_dir):
    p_land, p_put = _land(spark, f"{odd_dir}/daily_price.parquet", 3)
    d_land, d_put = _land(spark, f"{odd_dir}/dividends.parquet", 2)
    out = run_dir(spark, "stream")
    p_put(0)
    d_put(0)
    prices.streaming_stock_rating(spark, None, out_dir=out, price_source=p_land, dividend_source=d_land, max_files=1)
    p_put(1)
    p_put(2)
    d_put(1)
    got = prices.streaming_stock_rating(spark, None, out_dir=out, price_source=p_land, dividend_source=d_land,
                                        max_files=1)
    expected = rt.stock_rating(spark.read.parquet(f"{odd_dir}/daily_price.parquet"),
                               spark.read.parquet(f"{odd_dir}/dividends.parquet"))
    assert_same(spark_rows(got), spark_rows(expected))


def test_state_partitions_apply_to_a_new_checkpoint_only(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = run_dir(spark, "stream")
    got = counts.streaming_word_count(spark, small_dir, out_dir=out, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = [p for p in os.listdir(_local(f"{out}/checkpoint/state/0")) if p.isdigit()]
    assert sorted(state) == ["0", "1", "2"]
    expected = wd.word_count(spark.read.parquet(f"{small_dir}/text_lines.parquet"))
    assert_same(spark_rows(got), spark_rows(expected))


def test_compacted_changelog_gives_the_same_current_rows(spark, small_dir):
    from rillet.streaming.runner import compact_changelog, latest

    path = f"{small_dir}/text_lines.parquet"
    landing, land = _land(spark, path, 4)
    out = run_dir(spark, "stream")
    land(0)
    land(1)
    first = counts.streaming_word_count(spark, None, out_dir=out, source=landing, max_files=1)
    schema = spark.createDataFrame([], "word string, count bigint").schema
    upto = compact_changelog(spark, f"{out}/changes", ["word"], schema)
    assert upto == 1
    assert_same(spark_rows(latest(spark, f"{out}/changes", ["word"], schema)), spark_rows(first))
    assert compact_changelog(spark, f"{out}/changes", ["word"], schema) == 1
    land(2)
    land(3)
    got = counts.streaming_word_count(spark, None, out_dir=out, source=landing, max_files=1)
    assert_same(spark_rows(got), spark_rows(wd.word_count(spark.read.parquet(path))))


def test_compaction_runs_when_due(spark, small_dir):
    from rillet.streaming.runner import compact_if_due, snapshot_root

    path = f"{small_dir}/score_lines.parquet"
    landing, land = _land(spark, path, 3)
    out = run_dir(spark, "stream")
    for k in range(3):
        land(k)
    counts.streaming_avg_score_by_gender(spark, None, out_dir=out, source=landing, max_files=1)
    schema = spark.createDataFrame([], "gender string, total bigint, n bigint").schema
    assert compact_if_due(spark, f"{out}/changes", ["gender"], schema, every=10) is None
    assert compact_if_due(spark, f"{out}/changes", ["gender"], schema, every=2) == 2
    assert os.path.isdir(_local(f"{snapshot_root(f'{out}/changes')}/upto=2"))
    got = counts.streaming_avg_score_by_gender(spark, None, out_dir=out, source=landing, max_files=1)
    assert_same(spark_rows(got), spark_rows(sc.avg_score_by_gender(spark.read.parquet(path))))


def test_new_checkpoints_keep_state_in_rocksdb_and_the_session_its_settings(spark, small_dir):
    from rillet.streaming.runner import STATE_STORE

    before = spark.conf.get(STATE_STORE)
    out = run_dir(spark, "stream")
    counts.streaming_word_count(spark, small_dir, out_dir=out)
    assert spark.conf.get(STATE_STORE) == before
    assert "RocksDBStateStoreProvider" in open(_local(f"{out}/checkpoint/offsets/0")).read()


def test_current_rows_are_read_without_a_sort(spark, small_dir, capsys):
    from rillet.streaming.runner import latest

    out = run_dir(spark, "stream")
    counts.streaming_word_count(spark, small_dir, out_dir=out)
    latest(spark, f"{out}/changes", ["word"], spark.createDataFrame([], "word string, count bigint").schema).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
