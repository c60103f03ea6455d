"""Token alignment beside a plain version that encodes whole texts; the odd texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rillet.llm import alignment


@pytest.fixture(scope="module")
def table():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return alignment.PieceTable(a.read(), b.read())


def _groups(table, text):
    """Both sides' ids, cut wherever tokens of both end; none where a side spells the text otherwise."""
    if not text:
        return []
    sides = []
    for ids, spelled in ((table.a.encode(f" {text}", add_special_tokens=False).ids, table.a_bytes), (table.b.encode(text), table.b_bytes)):
        if b"".join(spelled[i] for i in ids) != f" {text}".encode():
            return []
        sides.append((ids, np.cumsum([len(spelled[i]) for i in ids]).tolist()))
    cuts = [[0, *(side[1].index(end) + 1 for end in sorted(set(sides[0][1]) & set(sides[1][1])))] for side in sides]
    return list(zip(*([ids[a:b] for a, b in zip(cut, cut[1:], strict=False)] for (ids, _), cut in zip(sides, cuts, strict=True)), strict=True))


def _brute(table, texts):
    aligned = [_groups(table, t) for t in texts]
    links = [[(a, b) for side_a, side_b in groups for a in side_a for b in side_b] for groups in aligned]
    docs = Counter(pair for found in links for pair in set(found))
    top = {}
    for (a, _), n in docs.items():
        top[a] = max(top.get(a, 0), n)
    rows = []
    for groups, found in zip(aligned, links, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found), sum(docs[p] == top[p[0]] for p in found),
            sum(docs[p] for p in found), hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


def _odd_texts():
    random.seed(3)
    signs = " ab'\n\t1é日▁<>s/=- 　​ ﬁ"
    made = ["".join(random.choices(signs, k=random.randint(1, 50))) for _ in range(400)]
    return made + ["", None, " ", "a  b", "x <s> </s> <0x0A> <|endoftext|> y", "▁ a", "a" * 5000, "a ", " a", "\n\nfoo  bar\r\n", "é ́ x", "\x00 a \x1c b"]


@pytest.mark.parametrize("frequent", [1_000_000, 300])
def test_same_alignment_as_whole_texts(spark, small_dir, table, frequent):
    texts = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()] + _odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, frequent=frequent).collect()}
    assert [found[i] for i in range(len(texts))] == _brute(table, texts)


def test_long_texts_are_aligned_span_by_span(table, monkeypatch):
    texts = ["the quick brown fox " * 40 + "jumps", "short", "über  die\nBrücke gehen " * 9]
    whole = alignment._aligned(table, [t.encode() for t in texts]).result(np.arange(3), np.arange(3))
    monkeypatch.setattr(alignment, "_SPAN", 50)
    assert alignment._aligned(table, [t.encode() for t in texts]).result(np.arange(3), np.arange(3)).equals(whole)


def test_overlaps_share_a_byte():
    a = pd.DataFrame({"doc": [0, 0, 0, 1], "start": [0, 2, 5, 6]})
    b = pd.DataFrame({"doc": [0, 0, 1, 1], "start": [0, 4, 6, 8]})
    assert alignment.overlaps(a, b).tolist() == [[0, 0], [1, 0], [1, 1], [2, 1], [3, 2], [3, 3]]


def test_no_documents_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    assert sorted((r["n_a"], r["count_sum"]) for r in alignment.align_tokenizers(docs).collect()) == [(0, 0), (2, 4), (2, 4)]
    assert alignment.align_tokenizers(docs.limit(0)).collect() == []
