"""Price history and authors' influence, on rows made up for the tests and on the given messages."""

import datetime as dt

import numpy as np
import pytest

from rillet.operators import corrections, influence


def _lines(spark, *rows):
    return spark.createDataFrame([(f"daily_price_{day}.csv", n, f"X,AB,{traded},1,2,1,{close},10,2") for day, n, traded, close in rows],
                                 "source_file string, line_no long, value string")


def test_history_keeps_every_word_on_a_price(spark, tmp_path):
    path = str(tmp_path / "history")
    first = _lines(spark, ("2020-01-02", 1, "2020-01-02", 5), ("2020-01-02", 2, "2020-01-02", 6), ("2020-01-03", 1, "2020-01-03", 7))
    later = _lines(spark, ("2020-01-05", 1, "2020-01-02", 8), ("2020-01-02", 3, "2020-01-02", 9), ("2020-xx-02", 3, "2020-01-02", 1))
    corrections.add_to_history(spark, path, first, 0)
    merged = corrections.add_to_history(spark, path, later, 1)
    day = lambda d: dt.date(2020, 1, d)
    rows = {(r["trade_date"], r["closing_price"], r["known_from"], r["known_until"]) for r in merged.collect()}
    assert rows == {(day(2), 9.0, day(2), day(5)), (day(2), 8.0, day(5), None), (day(3), 7.0, day(3), None)}
    known = {r["closing_price"] for r in corrections.price_history(spark, path, "2020-01-04").collect()}
    assert known == {9.0, 7.0}
    again = corrections.add_to_history(spark, path, first.union(later), 2).collect()
    assert {(r["trade_date"], r["closing_price"], r["known_from"], r["known_until"]) for r in again} == rows


def _exact(rows):
    """The one solution of the rules, from a system of linear equations."""
    posts = {r["tweet_id"]: r for r in rows}
    authors = sorted({r["handle"] for r in posts.values() if r["handle"] is not None})
    place, n = {a: i for i, a in enumerate(authors)}, len(authors)
    passed = np.zeros((n, n))
    for r in posts.values():
        target = posts.get(r["reply_to_id"])
        if target and None not in (r["handle"], target["handle"]) and r["handle"] != target["handle"]:
            passed[place[target["handle"]], place[r["handle"]]] += 1
    received = passed.sum(axis=1)
    given = passed.sum(axis=0)
    passed = np.where(given > 0, passed / np.maximum(given, 1), 1 / n)
    return dict(zip(authors, zip(received, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True), strict=True))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_influence_solves_its_rules(spark, folder, request):
    messages = spark.read.parquet(f"{request.getfixturevalue(folder)}/tweets.parquet")
    exact = _exact(messages.collect())
    found = influence.influential_handles(messages).collect()
    assert {r["handle"]: r["answers_received"] for r in found} == {h: n for h, (n, _) in exact.items()}
    assert all(r["score"] == pytest.approx(exact[r["handle"]][1], rel=2e-4) for r in found)


def test_influence_without_messages(spark):
    assert influence.influential_handles(spark.createDataFrame([], "tweet_id long, handle string, reply_to_id long")).collect() == []
