"""Mine phrases whose words occur together far more often than apart.

A first pass over the texts finds the n-grams that may be frequent: each part of the texts sends its
counts by ranges of hashes, and each range adds them up in a Misra-Gries summary.  The summary has room for
more n-grams than can reach the threshold, so every frequent one stays in it.  A second pass counts these exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.common import map_arrow, packed_numbers, saved, ship_package, unpacked_numbers

#: What ends a piece, and what separates its words.
BREAKS, SPACES = b".,;:!?\n\v\f\r", b" \t"
_END, _SPACE, _PIECE = (re.compile(p) for p in (rb"[.,;:!?\n-\r \t]", rb"[ \t]+", rb"[.,;:!?\n-\r]"))
_KIND = np.zeros(256, np.uint8)
_KIND[list(SPACES)], _KIND[list(BREAKS)] = 1, 2
#: Bytes of text handled at once.  Word numbers of 21 bits suffice for so many.
SLICE, CHUNK, _BITS = 1_000_000, 3_000_000, 21


def slices(text: bytes) -> Iterator[tuple[bytes, int]]:
    """A text in parts, each with the number of words at its start that repeat the end of the last part."""
    start, context = 0, []
    while True:
        end = _END.search(text, start + SLICE) if start + SLICE < len(text) else None
        part = b" ".join(context) + text[start:end.start() if end else len(text)]
        yield part, len(context)
        if end is None:
            return
        context = [w for w in _SPACE.split(_PIECE.split(part)[-1]) if w][-2:]
        start = end.start()


class Grams:
    """The different n-grams of one to three words in some texts, with their counts.

    ``texts`` has (language, text, number of words at the start that are not counted again).
    """

    def __init__(self, texts: list[tuple[str, bytes, int]]):
        joined = np.frombuffer(b"\n".join(t for _, t, _ in texts).lower(), np.uint8)
        kind = _KIND[joined]
        inside = kind == 0
        starts, ends = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])))).reshape(-1, 2).T
        piece = np.cumsum(kind == 2)[starts] if len(starts) else starts
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(joined[inside])]).dictionary_encode()

        text = np.searchsorted(np.cumsum([0] + [len(t) + 1 for _, t, _ in texts[:-1]]), starts, "right") - 1
        self.languages = sorted({lang for lang, _, _ in texts})
        language = np.array([self.languages.index(lang) for lang, _, _ in texts])[text]
        counted = np.arange(len(text)) - np.searchsorted(text, text) >= np.array([c for _, _, c in texts])[text]
        self.n_words = np.bincount(language[counted], minlength=len(self.languages))

        # A word of one language is another word in another language, so each n-gram has one language.
        known = len(words.dictionary)
        different, word = np.unique(language * known + words.indices.to_numpy(), return_inverse=True)
        self.words = words.dictionary.take(pa.array(different % max(known, 1)))
        self.language = different // max(known, 1)
        word += 1
        grams = [word[counted]]
        for n in (1, 2):
            whole = counted[n:] & (piece[n:] == piece[:-n])
            last = (word[:-n] << _BITS | word[1:len(word) - n + 1])[whole]
            grams.append(last if n == 1 else last << _BITS | word[n:][whole])
        self.grams, self.counts = np.unique(np.concatenate(grams), return_counts=True)

    def _parts(self) -> list[np.ndarray]:
        """Numbers of the last, the last but one and the third last word; -1 for none."""
        return [(self.grams >> shift & (1 << _BITS) - 1) - 1 for shift in (0, _BITS, 2 * _BITS)]

    def hashes(self, bits: int) -> np.ndarray:
        """A hash of each n-gram and its language that is the same everywhere."""
        seeds = [xxhash.xxh64_intdigest(lang) for lang in self.languages]
        word = np.array([xxhash.xxh64_intdigest(w, seeds[lang])
                         for w, lang in zip(self.words.to_pylist(), self.language.tolist())] + [0], np.uint64)
        h = np.zeros(len(self.grams), np.uint64)
        for part in reversed(self._parts()):
            h = (h ^ word[part]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)

    def rows(self, chosen: np.ndarray) -> pa.RecordBatch:
        """Language, phrase and count of the chosen n-grams, and the number of words for each language."""
        last, middle, first = (p[chosen] for p in self._parts())
        phrase = self.words.take(pa.array(last))
        for part in (middle, first):
            before = self.words.take(pa.array(part, mask=part < 0))
            phrase = pc.binary_join_element_wise(before, phrase, b" ", null_handling="skip")
        languages = pa.array(self.languages, pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([languages.take(pa.array(self.language[last])), languages]),
             pa.concat_arrays([phrase.cast(pa.string()), pa.nulls(len(languages), pa.string())]),
             pa.array(np.concatenate((self.counts[chosen], self.n_words)))], ["lang", "phrase", "n"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Grams]:
    """The n-grams of a task's texts (``lang``, ``text``), a bounded number of bytes at a time."""
    waiting, size = [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for part, context in slices(text.as_buffer().to_pybytes()):
                waiting.append((lang.as_py(), part, context))
                size += len(part) + 1
                if size >= CHUNK:
                    yield Grams(waiting)
                    waiting, size = [], 0
    if waiting:
        yield Grams(waiting)


class Summary:
    """A Misra-Gries summary: counts of at most ``capacity`` keys, each too low by at most ``missing``."""

    def __init__(self, capacity: int):
        self.capacity, self.missing = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def merge(self, keys: list[np.ndarray], counts: list[np.ndarray]) -> None:
        """Add other summaries' counts, then lower all until few enough are left."""
        self.keys, at = np.unique(np.concatenate((self.keys, *keys)), return_inverse=True)
        self.counts = np.bincount(at, np.concatenate((self.counts, *counts)), len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            least = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            left = self.counts > least
            self.keys, self.counts = self.keys[left], self.counts[left] - least
            self.missing += int(least)


def possibly_frequent(docs: DataFrame, total: int, threshold: int, part_bytes: int, filter_bits: int) -> tuple[np.ndarray, int]:
    """A bit for each of 2^``filter_bits`` ranges of hashes that may hold an n-gram of ``threshold``
    occurrences or more, and how many bits a hash has.

    ``total`` is the number of bytes in all texts.  Hashes are long enough that few n-grams share one;
    those that do are counted as one here, which can only keep more of them.
    """
    ranges = min((total // part_bytes).bit_length(), filter_bits - 3)
    bits = min(max(total.bit_length() + 10, filter_bits), 64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams in _chunks(batches):
            h = grams.hashes(bits)
            order = np.argsort(h)
            h, n = h[order], grams.counts[order]
            edges = np.searchsorted(h, np.arange(1, 1 << ranges, dtype=np.uint64) << np.uint64(bits - ranges))
            edges = [0, *edges.tolist(), len(h)]
            some = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _, _ in some], pa.int64()),
                 pa.array([packed_numbers(np.diff(h[a:b], prepend=np.uint64(0))) for _, a, b in some], pa.binary()),
                 pa.array([packed_numbers(n[a:b]) for _, a, b in some], pa.binary())], ["range", "keys", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        mass = sum(int(unpacked_numbers(c.as_py(), np.int64).sum()) for c in rows["counts"])
        summary, keys, counts, waiting = Summary(mass // threshold + 1), [], [], 0
        for k, c in zip(rows["keys"], rows["counts"]):
            keys.append(np.cumsum(unpacked_numbers(k.as_py(), np.uint64), dtype=np.uint64))
            counts.append(unpacked_numbers(c.as_py(), np.int64))
            waiting += len(keys[-1])
            if waiting > summary.capacity:
                summary.merge(keys, counts)
                keys, counts, waiting = [], [], 0
        summary.merge(keys, counts)
        found = summary.keys[summary.counts + summary.missing >= threshold] >> np.uint64(bits - filter_bits)
        size = 1 << filter_bits - ranges
        slots = np.zeros(size, bool)
        slots[found.astype(np.int64) % size] = True
        return pa.table([rows["range"][:1], pa.array([np.packbits(slots).tobytes()])], ["range", "slots"])

    sent = map_arrow(docs, count, "range long, keys binary, counts binary")
    found = np.zeros((1 << ranges, 1 << filter_bits - ranges - 3), np.uint8)
    for k, slots in sent.groupBy("range").applyInArrow(add, "range long, slots binary").collect():
        found[k] = np.frombuffer(slots, np.uint8)
    return found.ravel(), bits


def frequent_grams(docs: DataFrame, *, threshold: int = 10, part_bytes: int = 8_000_000,
                   most_bits: int = 27) -> DataFrame:
    """``lang, phrase, n``: all n-grams of one to three words that occur ``threshold`` times or more.

    ``docs`` has ``lang`` and ``text``.  A row without a phrase has the language's number of words.  The filter
    between the passes has at most 2^``most_bits`` bits.  What it lets through too much costs time, and drops out
    once it is counted.
    """
    ship_package(docs)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    filter_bits = min(max(total.bit_length(), 8), most_bits)
    slots, bits = possibly_frequent(docs, total, threshold, part_bytes, filter_bits)
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams in _chunks(batches):
            slot = (grams.hashes(bits) >> np.uint64(bits - filter_bits)).astype(np.int64)
            yield grams.rows(np.flatnonzero(shared.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1))

    return map_arrow(docs, count, "lang string, phrase string, n long").groupBy("lang", "phrase") \
        .agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= threshold))


def mine_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", threshold: int = 10,
                 inside: int = 50, top: int = 2000) -> DataFrame:
    """The most closely bound phrases of two or three words in each language.

    A-Z are lower-cased; punctuation and line ends split a text into pieces, which no phrase crosses.  A
    phrase that occurs ``a`` times, and its two parts ``l`` and ``r`` times, scores ``1000000 * a * a / (l * r)``,
    rounded down, at the cut where this is least (the first such).  A phrase is dropped if a longer one that occurs
    ``threshold`` times or more contains it and has at least ``inside`` percent of its occurrences.  Returns
    ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the language's number of words; ranks go
    by score, then ``a``, both descending, then by the phrase's bytes.

    A null language is ``und``, and null texts have no words.  Repeated rows count each time.  An empty
    table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text_col).cast("string").alias("text")).where("text is not null")
    grams = saved(frequent_grams(docs, threshold=threshold), "grams")
    words = grams.where("phrase is null").select("lang", F.col("n").alias("n_words"))
    counts = grams.where("phrase is not null")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where("size(w) > 1")

    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"), "w").select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
        F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000), l * r)
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    longer = phrases.where("size(w) = 3").select(
        "lang", F.explode(F.expr("array(w[0] || ' ' || w[1], w[1] || ' ' || w[2])")).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = scored.join(longer, ["lang", "phrase"], "left") \
        .where(F.col("longest").isNull() | (F.col("longest") * 100 < F.col("a") * inside))
    # Parts of a language first choose their own best, so that no task ranks all phrases of a large one.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(256))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return kept.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
