"""Whole license texts, made up for the tests, at known places in documents."""

import random

from rillet.llm.licenses import find_license_texts

VOCABULARY = ["".join(random.Random(n).choices("abdeghiklmnorstu", k=3 + n % 5)) for n in range(600)]


def _words(seed, n):
    return random.Random(seed).choices(VOCABULARY, k=n)


def _edited(words, seed):
    """A few words changed, one left out and two added."""
    rng, words = random.Random(seed), list(words)
    for at in rng.sample(range(10, len(words) - 10), len(words) // 100 + 1):
        words[at] = "changed"
    del words[len(words) // 2]
    return [*words[:30], "two", "more", *words[30:]]


def test_texts_are_found_where_they_stand(spark):
    short, long = _words(1, 170), _words(2, 2500)
    near, far = _edited(short, 3), _edited(long, 4)
    halves = [*short[85:], *_words(5, 300), *short[:85]]
    docs = {
        1: [*_words(6, 50), *near, *_words(7, 40)], 2: [*far, *_words(8, 900), *short, *_words(9, 30), *short], 3: _words(10, 4000),
        4: halves, 5: short[:100], 6: short[:5] * 200, 7: short[:3],
    }
    rows = [(n, ", ".join(words).upper()) for n, words in docs.items()] + [(8, None), (9, ""), (None, " ".join(short))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    templates = spark.createDataFrame(
        [("short", " ".join(short)), ("short", " ".join(short)), ("short", " ".join(short[:-3])), ("long", " ".join(long)), ("none", None), (None, "x"), ("tiny", "a b")],
        "label string, text string",
    )
    found = find_license_texts(table, templates).collect()
    places = sorted((r["doc_id"] or 0, r["first_word"], r["last_word"], r["label"]) for r in found)
    begin = len(far) + 900
    assert [p for p in places if p[3] == "long"] == [(2, 0, len(far) - 1, "long")]
    assert [p[:2] for p in places if p[3] == "short"] == [(0, 0), (1, 50), (2, begin), (2, begin + 200)]
    assert all(abs(last - first - 169) <= 3 for _, first, last, label in places if label == "short")
    assert all(r["share"] >= 0.8 for r in found)
    assert find_license_texts(table, templates.limit(0)).count() == find_license_texts(table.limit(0), templates).count() == 0
