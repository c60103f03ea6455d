"""Benchmark items in training documents, also when their numbers and names were changed.

Texts are canonicalised to templates: numbers, names and units become typed
placeholders. Windows of five template words are hashed and joined with those
of the benchmark. A document leaks an item if windows that line up cover
enough of it and if the slots agree: most numbers and names that stand in an
item more than once were replaced by the same thing each time. A capitalised
word that starts a sentence may be a name or not, so texts are read both ways.
They are also read as plain words, which finds verbatim copies of items that are
short or consist mostly of numbers, units and names.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ..session import checkpoint_root
from .words import WordTable, map_documents, row_key, texts

#: Units of measure and currency, replaced by one placeholder.
UNITS = frozenset(
    b"mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters "
    b"mg g kg lb lbs oz ton tons gram grams pound pounds ml l litre litres liter liters "
    b"s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    b"usd eur gbp dollar dollars euro euros cent cents percent kmh mph".split()
)
_WORD, _NUMBER, _NAME, _UNIT = range(4)
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "%")
_DIGITS = re.compile(rb"[\d.,:/]*\d[\d.,:/]*%?")
#: Characters of scripts written without spaces (Thai, Lao, Tibetan, Burmese, Khmer, Chinese, Japanese), each a word of its own.
_UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbf][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}|\xef[\xbc-\xbe][\x80-\xbf]|\xf0[\xa0-\xb3][\x80-\xbf]{2}"
)
_FILTER_BITS = 22


def _describe(raw: bytes) -> tuple[int, int, bool, bool]:
    """Hash of the bare lower-case word, kind, whether it ends a sentence, whether it is no word at all."""
    word = raw.strip(_PUNCTUATION)
    plain = word.decode("utf-8", "replace")
    small = plain.lower().encode()
    if word[:1].isdigit() and _DIGITS.fullmatch(word):
        kind = _NUMBER
    elif small in UNITS:
        kind = _UNIT
    elif plain[:1].isupper() and not plain.isupper():
        kind = _NAME
    else:
        kind = _WORD
    empty = not word or (_UNSPACED.fullmatch(word) is not None and unicodedata.category(plain)[0] in "PZ")
    return xxhash.xxh64_intdigest(small, 1), kind, raw[-1] in b".!?:", empty


def _hashes(code: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every window of ``width`` codes; windows of another seed hash differently."""
    n = max(0, len(code) - width + 1)
    hashes = np.full(n, seed, np.uint64)
    for i in range(width):
        hashes = (hashes ^ code[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    return hashes


class Templates:
    """Turns a text into hashed template windows with their slot values."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.table = WordTable(_describe, (np.uint64, np.int8, np.bool_, np.bool_))

    def words(self, text: bytes, names: bool = True, opening: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word its kind, its value and whether it fills a slot.

        A capital makes a name only before small letters, and fills a slot only
        inside a sentence; ``opening`` says whether the text starts a sentence.
        Without ``names`` they are words like others.
        """
        if not text.isascii():
            text = _UNSPACED.sub(rb" \g<0> ", text)
        rows = self.table.rows(text.split())
        value, kind, ends, empty = (c[rows] for c in self.table.columns)
        start = np.concatenate([[opening], ends[:-1]])[: len(rows)]
        slot = (kind != _WORD) & ~((kind == _NAME) & (start if names else True))
        word = ~empty
        return kind[word], value[word], slot[word]

    def _held(self, marks: np.ndarray) -> np.ndarray:
        """How many marked words each window holds."""
        return sum(marks[i : max(0, len(marks) - self.window + 1) + i].astype(np.int64) for i in range(self.window))

    def windows(self, kind: np.ndarray, value: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Hashes of all template windows. One in which placeholders outnumber words says too little and gets hash zero."""
        hashes = _hashes(np.where(slot, kind.astype(np.uint64), value), self.window)
        return np.where(2 * self._held(slot) > self.window, np.uint64(0), hashes)

    def readings(self, kind: np.ndarray, value: np.ndarray, slot: np.ndarray, capitals: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """Window hashes and slots with capitals read as names ``inside`` sentences, in ``all`` places, or in ``both`` ways.

        In both ways, a window without a capital at a sentence start comes once.
        """
        found = [(self.windows(kind, value, slot), slot)] if capitals != "all" else []
        named = kind != _WORD
        if capitals != "inside":
            hashes = self.windows(kind, value, named)
            found.append((hashes if capitals == "all" else np.where(self._held(named != slot) > 0, hashes, np.uint64(0)), named))
        return found

    def phrases(self, value: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all windows of ``width`` plain words. Below the full window only the first of equal ones keeps its hash."""
        hashes = _hashes(value, width, seed=width)
        if width < self.window:
            again = np.ones(len(hashes), np.bool_)
            again[np.unique(hashes, return_index=True)[1]] = False
            hashes[again] = 0
        return hashes


@functools.cache
def shared_templates(window: int) -> Templates:
    """One word table per Python worker, so later tasks find the words of earlier ones."""
    return Templates(window)


_WINDOWS = "doc_id long, hash long, place int, slots array<struct<at: int, value: long>>"


def text_windows(
    docs: DataFrame, window: int, wanted: np.ndarray | None = None, *, template: bool = True, capitals: str = "inside",
    widths: tuple[int, ...] = (), whole: bool = False, **reading: bool
) -> DataFrame:
    """(doc_id, hash, place, slots) of the windows of each text; ``wanted`` is a bitmap that lets few other hashes pass.

    ``template`` asks for template windows, ``capitals`` says which capitals
    are names in them, ``reading`` is passed on to ``Templates.words``; ``widths`` asks for windows of so many plain words,
    which have no slots. With ``whole``, a width below ``window`` is for texts
    of just that length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    kind = pa.list_(pa.struct([("at", pa.int32()), ("value", pa.int64())]))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, bitmap = shared_templates(window), shared.value
        for batch in batches:
            rows, hashes, places, slots = [], [], [], []
            for row, text in enumerate(texts(batch)):
                kind_of, value, slot = templates.words(text, **reading)
                found = templates.readings(kind_of, value, slot, capitals) if template else []
                found += [(templates.phrases(value, w), None) for w in widths if not whole or w == min(window, len(value))]
                for hashed, filled in found:
                    keep = hashed != 0
                    if bitmap is not None:
                        keep &= bitmap[hashed >> np.uint64(64 - _FILTER_BITS)]
                    for place in np.flatnonzero(keep).tolist():
                        rows.append(row)
                        places.append(place)
                        at = np.flatnonzero(filled[place : place + window]) + place if filled is not None else np.zeros(0, np.int64)
                        slots.append([{"at": a, "value": v} for a, v in zip(at.tolist(), value[at].view(np.int64).tolist(), strict=True)])
                    hashes.append(hashed[keep].view(np.int64))
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(np.concatenate([*hashes, np.zeros(0, np.int64)])),
                 pa.array(places, pa.int32()), pa.array(slots, kind)],
                names=["doc_id", "hash", "place", "slots"],
            )

    return map_documents(docs, work, _WINDOWS)


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item_id, reading, hash, item_place, item_slots, windows, strict) of each benchmark item in each reading that can tell it.

    ``windows`` counts the item's windows in the reading. Reading 0 is the
    plain one; the others are templates: as it stands, in capitals throughout
    (where names do not show), in the middle of a sentence, and with names at
    the start of sentences. A template
    counts if all windows have enough words, or at least half of them and as
    many as a window is wide. ``strict`` marks items without such a template.
    """
    asked = benchmark.where("item_id is not null").select(F.col("item_id").alias("doc_id"), "text")
    readings = [{"template": False, "widths": tuple(range(1, window + 1)), "whole": True}, {}, {"names": False}, {"opening": False}, {"capitals": "all"}]
    rows = functools.reduce(DataFrame.union, [text_windows(asked, window, **r).withColumn("reading", F.lit(i)) for i, r in enumerate(readings)])
    items = rows.select(
        F.col("doc_id").alias("item_id"), "reading", "hash", F.col("place").alias("item_place"), F.col("slots").alias("item_slots")
    ).distinct().checkpoint()
    item, plain = W.partitionBy("item_id"), F.col("reading") == 0
    most = F.max(F.when(plain, F.col("windows"))).over(item)
    sizes = (
        items.groupBy("item_id", "reading").agg(F.countDistinct("item_place").alias("windows")).withColumn("most", most)
        .where(plain | (F.col("windows") == F.col("most")) | ((F.col("windows") >= window) & (2 * F.col("windows") >= F.col("most"))))
        .select("item_id", "reading", "windows", (F.max("reading").over(item) == 0).alias("strict"))
    )
    return items.join(sizes, ["item_id", "reading"]).checkpoint()


@F.udf(returnType=ArrayType(IntegerType()), useArrow=False)
def _strayed(windows: list | None) -> list[int] | None:
    """Places of the windows with a slot that got another value than its equals mostly did; null if too many did.

    One repeated value may always come apart, since numbers can be equal by
    chance; of several, at least half must hold together.
    """
    values: dict[int, dict[int, int]] = {}
    for _, slots in windows or []:
        for at, old, new in slots:
            values.setdefault(old, {})[at] = new
    repeated = [set(new.values()) for new in values.values() if len(new) > 1]
    if sum(len(new) > 1 for new in repeated) > max(1, len(repeated) / 2):
        return None
    usual = {old: Counter(new for _, new in sorted(at.items())).most_common(1)[0][0] for old, at in values.items()}
    return [place for place, slots in windows or [] if any(new != usual[old] for _, old, new in slots)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, *, window: int = 5, min_share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share, place) for every benchmark item that a document holds.

    ``share`` is the part of the item's windows found in the document in line
    and with consistent slots, at least ``min_share``, in the reading that
    finds most. Windows with a stray slot value count neither as found nor as
    missing, if they are fewer than the others. ``place`` is the word at which the item starts. An item that is
    too short for a template, or mostly numbers, units and names, must stand
    there word for word. So an item of one word is found wherever the word is.
    Null or empty texts and rows without an id leak nothing; repeated rows
    count once. Which hashes can match is first tested in a bitmap of fixed
    size; the join with the benchmark then works for a benchmark of any size.
    """
    checkpoint_root(docs.sparkSession)
    items = _item_windows(benchmark, window)
    bucket = F.shiftrightunsigned("hash", 64 - _FILTER_BITS).cast("int").alias("bucket")
    wanted = np.zeros(2**_FILTER_BITS, np.bool_)
    wanted[items.select(bucket).distinct().toPandas()["bucket"].to_numpy(np.int64)] = True
    short = items.where((F.col("reading") == 0) & (F.col("windows") == 1)).select("hash")
    widths = tuple(range(1, window + 1)) if short.take(1) else (window,)

    found = (
        text_windows(docs, window, wanted, capitals="both", widths=widths).where("doc_id is not null").join(items, "hash")
        .select("doc_id", "item_id", "reading", "windows", "strict", "item_place", (F.col("place") - F.col("item_place")).alias("line"), "slots", "item_slots")
    )
    pairs = F.zip_with("item_slots", "slots", lambda old, new: F.struct(old["at"].alias("at"), old["value"].alias("old"), new["value"].alias("new")))
    lines = found.groupBy("doc_id", "item_id", "reading", "windows", "strict", "line").agg(
        F.collect_set(F.struct("item_place", pairs.alias("slots"))).alias("hits")
    ).where(~F.col("strict") | (F.size("hits") == F.col("windows")))
    slots = F.flatten("hits.slots")
    changes = F.size(F.array_distinct(F.transform(slots, lambda s: F.struct(s["old"], s["new"]))))
    split = changes > F.size(F.array_distinct(F.transform(slots, lambda s: s["old"])))
    agreed = (
        lines.withColumn("split", split).withColumn("stray", _strayed(F.when(F.col("split"), F.col("hits"))))
        .where("stray is not null").withColumn("places", F.array_except("hits.item_place", "stray"))
    )
    every = lambda column: F.array_distinct(F.flatten(F.collect_set(column)))
    share = F.col("found") / (F.col("windows") - F.col("left_out"))
    return (
        agreed.groupBy("doc_id", "item_id", "reading", "windows")
        .agg(every("places").alias("places"), every("stray").alias("stray"), F.max_by("line", F.size("places")).alias("place"))
        .withColumn("found", F.size("places")).withColumn("left_out", F.size(F.array_except("stray", "places")))
        .where("found > left_out").groupBy("doc_id", "item_id").agg(F.max(F.struct(share.alias("share"), "reading", "place")).alias("best"))
        .select("doc_id", "item_id", "best.share", "best.place").where(F.col("share") >= min_share)
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, whatever their doc_id; columns unchanged.

    An item of a single word is no reason to drop every document with that word.
    """
    told = F.trim("text").rlike(r"\S\s+\S|[^\x00-\x7F]{5}")
    keyed = docs.select(row_key().alias("row"), F.struct(*docs.columns).alias("doc"))
    leaks = benchmark_leaks(keyed.select(F.col("row").alias("doc_id"), "doc.text"), benchmark.where(told), **options)
    return keyed.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")
