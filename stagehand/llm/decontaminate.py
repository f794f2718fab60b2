"""Find and remove passages of benchmark tests in training documents.

Every window of ten consecutive words of a test is looked up in every document.  The windows are
held as a hash set in each task; hits are verified word by word.  If the tests are too many for that, tasks
hold only a filter of fixed size, and what passes it is joined with the tests' windows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import ROWS, map_arrow, map_batches, saved

#: Words are runs of a-z, digits and characters beyond ASCII, after lower-casing A-Z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
_PRIME = 0x9E3779B97F4A7C15
#: Size of the filter for very many tests: 2^27 bits, or 16 MB.  Beyond some 10^8 windows it lets more texts' windows
#: through to the join than needed.
_FILTER_BITS = 27
#: Windows that a task writes out at a time.
_WINDOWS = 1 << 16


def lower(text: str) -> str:
    return text.lower() if text.isascii() else text.translate(_ASCII_LOWER)


def _window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` ids."""
    n = len(ids) - size + 1
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * np.uint64(_PRIME) + ids[i:n + i]
    return h ^ (h >> np.uint64(29))


class TestWindows:
    """The windows of a set of tests, ready to be found in texts.

    A test of fewer words than ``window`` is one shorter window; one without words has none.
    """

    __test__ = False

    def __init__(self, tests: list[tuple[str | None, str | None]], window: int = 10):
        self.words: dict[str, int] = {}
        owners: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in tests:
            ids = [self.words.setdefault(w, len(self.words) + 1)
                   for w in WORD.findall(lower(text or ""))]
            if ids:
                size = min(window, len(ids))
                for i in range(len(ids) - size + 1):
                    owners[size][tuple(ids[i:i + size])].add(item)
        self.owners = {size: dict(found) for size, found in owners.items()}
        self.hashes = {size: np.unique(np.concatenate(
            [_window_hashes(np.array(w, np.uint64), size) for w in found]))
            for size, found in self.owners.items()}

    def find(self, words: list[str]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurring window, and the tests that own such windows."""
        hit, items = np.zeros(len(words), bool), set()
        get = self.words.get
        ids = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        known = np.concatenate(([0], np.cumsum(ids != 0)))
        for size, hashes in self.hashes.items():
            if len(words) < size:
                continue
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(starts):
                continue
            h = _window_hashes(ids, size)[starts]
            at = np.searchsorted(hashes, h)
            at[at == len(hashes)] = 0
            for i in starts[hashes[at] == h].tolist():
                if found := self.owners[size].get(tuple(ids[i:i + size].tolist())):
                    hit[i:i + size] = True
                    items |= found
        return hit, items


def _as_text(tests: DataFrame, item_col: str, text_col: str, max_chars: int) -> tuple[DataFrame, bool]:
    """``item`` and ``text`` of the tests, and whether they are few enough for one task to hold their windows."""
    tests = tests.select(F.col(item_col).cast("string").alias("item"),
                         F.col(text_col).cast("string").alias("text"))
    return tests, (tests.agg(F.sum(F.length("text"))).first()[0] or 0) <= max_chars


_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _runs(hit: np.ndarray) -> list[list[int]]:
    """First and past-last number of each run of hit words."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).reshape(-1, 2).tolist()


def _cut(text: str, words: list[re.Match], runs: list[list[int]]) -> str:
    """The text without what lies between the first and last word of each run."""
    parts, last = [], 0
    for a, b in runs:
        parts.append(text[last:words[a].start()])
        last = words[b - 1].end()
    return "".join(parts) + text[last:]


def _search(docs: DataFrame, tests: DataFrame, window: int) -> DataFrame:
    """``find_test_passages`` for tests that one task can hold; ``docs`` has an id and a text."""
    id_col = docs.columns[0]
    shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in tests.collect()])

    def make():
        windows = TestWindows(shared.value, window)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, hits, items = [], [], []
            for text in batch.column(1).to_pylist():
                words = WORD.findall(lower(text or ""))
                hit, found = windows.find(words)
                counts.append(len(words))
                hits.append([{"start": a, "end": b} for a, b in _runs(hit)])
                items.append(sorted(i for i in found if i is not None))
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, _RUNS),
                 pa.array(items, pa.list_(pa.string()))], [id_col, "n_words", "hits", "items"])
        return run

    return map_batches(docs, make, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, n_words long, "
                                   "hits array<struct<start:int,end:int>>, items array<string>")


class JoinedWindows:
    """The windows of tests of any number: a stored table to join with, and a filter that tasks can hold."""

    def __init__(self, tests: DataFrame, window: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                    words = WORD.findall(lower(text or ""))
                    size = min(window, len(words))
                    slots = self._slots(words, size) if words else []
                    for k in range(0, len(slots), _WINDOWS):
                        some = slots[k:k + _WINDOWS]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([" ".join(words[i:i + size]) for i in range(k, k + len(some))], pa.string()),
                             pa.array([item] * len(some), pa.string()), pa.array(some), pa.array([size] * len(some))],
                            ["window", "item", "slot", "size"])

        found = saved(map_arrow(tests, run, "window string, item string, slot long, size long"), "test-windows")
        self.rows = found.select("window", "item")
        self.sizes = [r[0] for r in found.select("size").distinct().collect()]
        # Spark's bitmaps number their bits from 1, in buckets of 32768.
        buckets = found.groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("n")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bits"))
        self.bits = np.zeros((1 << _FILTER_BITS - 15, 1 << 12), np.uint8)
        for n, bits in buckets.toLocalIterator():
            self.bits[n - 1] = np.frombuffer(bits, np.uint8)

    @staticmethod
    def _slots(words: list[str], size: int) -> np.ndarray:
        """Where the filter keeps each window of ``size`` words."""
        ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        return (_window_hashes(ids, size) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def search(self, docs: DataFrame) -> DataFrame:
        """The same as ``_search``, with one row for each id, in one pass over ``docs``.  Ids must be unique."""
        id_col, id_type = docs.columns[0], docs.schema[0].dataType.simpleString()
        shared, sizes, slots_of = docs.sparkSession.sparkContext.broadcast(self.bits.ravel()), self.sizes, self._slots

        def batch_of(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            row, n_words, start, end, window = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row)), pa.array(n_words, pa.int64()), pa.array(start, pa.int32()),
                 pa.array(end, pa.int32()), pa.array(window, pa.string())], [id_col, "n_words", "start", "end", "window"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, ROWS):
                    ids, texts = batch.slice(first, ROWS).columns
                    rows: list[tuple] = []
                    for row, text in enumerate(texts):
                        words = WORD.findall(lower(text.as_py() or ""))
                        rows.append((row, len(words), None, None, None))
                        for size in sizes:
                            slots = slots_of(words, size) if len(words) >= size else np.empty(0, np.int64)
                            for i in np.flatnonzero(shared.value[slots >> 3] >> (slots & 7) & 1).tolist():
                                rows.append((row, None, i, i + size, " ".join(words[i:i + size])))
                                if len(rows) >= _WINDOWS:
                                    yield batch_of(ids, rows)
                                    rows = []
                    if rows:
                        yield batch_of(ids, rows)

        seen = saved(map_arrow(docs, run, f"`{id_col}` {id_type}, n_words long, start int, end int, window string"),
                     "windows")
        hits = seen.where("window is not null").join(self.rows, "window")
        every = seen.where("window is null").select(id_col, "n_words", F.lit(None).alias("hit"), F.lit(None).alias("item")) \
            .union(hits.select(id_col, F.lit(None), F.struct("start", "end"), "item"))
        found = every.groupBy(id_col).agg(F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits"),
                                          F.array_sort(F.collect_set("item")).alias("items"))

        def joined(b: pa.RecordBatch) -> pa.RecordBatch:
            runs = []
            for n, hits in zip(b["n_words"].to_pylist(), b["hits"].to_pylist()):
                hit = np.zeros(n, bool)
                for h in hits:
                    hit[h["start"]:h["end"]] = True
                runs.append([{"start": a, "end": z} for a, z in _runs(hit)])
            return pa.RecordBatch.from_arrays([b[id_col], b["n_words"], pa.array(runs, _RUNS), b["items"]],
                                              [id_col, "n_words", "hits", "items"])

        return map_batches(found, lambda: joined, found.schema)


def find_test_passages(docs: DataFrame, tests: DataFrame, *, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = 10,
                       max_chars: int = 2_000_000) -> DataFrame:
    """What each document shares with the tests.

    Returns the id column, ``n_words``, ``hits`` (runs of words inside occurring windows, as
    first and past-last word number) and ``items`` (the tests that own these windows, as sorted
    strings), one row for each row of ``docs``.  Null and empty texts have no words.  Tests with a
    null id count for ``hits`` only.  Every test is searched in every document, in one pass: with tests of over
    ``max_chars`` characters in all, by a join, with the same result.  Empty tables of tests find nothing.
    """
    docs = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    tests, few = _as_text(tests, item_col, item_text_col, max_chars)
    if few:
        return _search(docs, tests, window)
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id")).alias("key"), "text")
    return JoinedWindows(tests, window).search(rows) \
        .select(F.col("key.id").alias(id_col), "n_words", "hits", "items")


def remove_test_passages(docs: DataFrame, tests: DataFrame, *, text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                         max_share: float = 0.5, max_chars: int = 2_000_000) -> DataFrame:
    """The documents without passages of the tests.

    From each text goes everything between the first and last word of a run of hit words, again
    until no window occurs.  Documents of which more than ``max_share`` of the words were hit are
    dropped.  All other rows stay, with all their columns; texts without hits stay as they are.
    Tests of over ``max_chars`` characters are searched by a join, with the same result.
    """
    tests, few = _as_text(tests, item_col, item_text_col, max_chars)
    if not few:
        return _remove_by_join(docs, JoinedWindows(tests, window), text_col, max_share)
    columns, at = docs.columns, docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in tests.collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = TestWindows(shared.value, window)

        def clean(text: str | None) -> tuple[str | None, bool]:
            before = lost = 0
            while text:
                words = list(WORD.finditer(lower(text)))
                before = before or len(words)
                hit, _ = windows.find([w[0] for w in words])
                if not hit.any():
                    break
                lost += int(hit.sum())
                text = _cut(text, words, _runs(hit))
            return text, lost <= max_share * before

        for batch in batches:
            cleaned = [clean(t) for t in batch.column(at).to_pylist()]
            texts = pa.array([t for t, _ in cleaned], batch.schema.types[at])
            arrays = [texts if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(arrays, columns) \
                .filter(pa.array([kept for _, kept in cleaned], pa.bool_()))

    return map_arrow(docs, run, docs.schema)


def _remove_by_join(docs: DataFrame, windows: JoinedWindows, text_col: str, max_share: float) -> DataFrame:
    """``remove_test_passages`` for very many tests.

    Texts that were cut are searched again until no window occurs.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "texts")
    left = rows.select("__row", F.col(text_col).cast("string").alias("text"),
                       F.lit(0).cast("long").alias("lost"), F.lit(None).cast("long").alias("words"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for text, hits in zip(batch["text"].to_pylist(), batch["hits"].to_pylist()):
            texts.append(_cut(text, list(WORD.finditer(lower(text))), [[h["start"], h["end"]] for h in hits]))
        return pa.RecordBatch.from_arrays([batch["__row"], pa.array(texts, pa.string()), batch["lost"], batch["words"]],
                                          ["__row", "text", "lost", "words"])

    edits = left.limit(0)
    while True:
        found = windows.search(left.select("__row", "text")).where("size(hits) > 0")
        n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
        hit = left.join(found, "__row").select("__row", "text", (F.col("lost") + n_hit).alias("lost"),
                                               F.coalesce("words", "n_words").alias("words"), "hits")
        left = saved(map_batches(hit, lambda: cut, left.schema), "cut-texts")
        if left.isEmpty():
            break
        edits = edits.union(left)
    last = edits.groupBy("__row").agg(F.max_by(F.struct("text", "lost", "words"), "lost").alias("__last"))
    text = F.when(F.col("__last").isNull(), F.col(text_col)).otherwise(F.col("__last.text")).alias(text_col)
    return rows.join(last, "__row", "left") \
        .where(F.col("__last").isNull() | (F.col("__last.lost") <= max_share * F.col("__last.words"))) \
        .select(*(text if c == text_col else F.col(c) for c in docs.columns))
