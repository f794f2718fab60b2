"""Score documents by cross-entropy difference between two n-gram models.

One model is counted on target documents, the other on the whole corpus.  Both are interpolated
bigram models over all words of the corpus, and the corpus's counts are scaled to the target's number
of words, so that smoothing weighs alike in both.  A document's score is its loss per word under the
target model less that under the corpus model: the lower, the more it reads like the target.

Every distinct word and pair has a count of its own.  Documents are dealt into chunks that one task
can hold; each chunk sends its counts, split by ranges of hashes, to be added up with those of the
other chunks, and gets back the sums for the words and pairs it has.  So a very common word is one
entry for each chunk, and no task or driver holds the counts of the whole corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import packed_numbers, ship_package, unpacked_numbers

_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


class Bigrams:
    """Turns a text into 64-bit hashes of its words and of its pairs of neighbours.

    Hashes of words are even, those of pairs odd.  ``texts`` are those that will be asked for.
    """

    def __init__(self, texts: pa.ChunkedArray):
        size = min(4 * _STEP, pc.max(pc.binary_length(texts)).as_py() or 0)
        with np.errstate(over="ignore"):
            self.up = np.cumprod(np.full(size, _BASE, np.uint64))
            self.down = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))

    def _hashes(self, text: str) -> np.ndarray:
        """A 64-bit hash of each run of characters above the space, with A-Z lower-cased."""
        b = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
        inside = np.concatenate(([False], b > 32, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(b * self.up[:len(b)], dtype=np.uint64)))
        h = (sums[edges[:, 1]] - sums[edges[:, 0]]) * self.down[edges[:, 0]]
        h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93)

    def grams(self, text: str | None) -> np.ndarray:
        """The text's words in a first row, and its pairs, the first of which has no left word."""
        text, parts, start = text or "", [], 0
        while start < len(text):
            end = start + _STEP
            if end < len(text):
                space = re.compile(r"\s").search(text, end - 1000, end)
                end = space.start() if space else end
            parts.append(self._hashes(text[start:end]))
            start = end
        h = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        before = np.concatenate((np.zeros(1, np.uint64), h[:-1]))[:len(h)]
        pair = (before * np.uint64(0xC2B2AE3D27D4EB4F) ^ h) * np.uint64(_BASE)
        pair ^= pair >> np.uint64(32)
        return np.stack((h & ~np.uint64(1), pair * np.uint64(_BASE) | np.uint64(1)))


def _chunk_counts(docs: DataFrame, target: DataFrame, chunks: int) -> DataFrame:
    """For each chunk and range of hashes: the distinct grams in order, with their counts in target
    documents and in all.  A chunk has a row for every range."""
    def count(texts: pa.Table, targets: pa.Table) -> pa.Table:
        bigrams = Bigrams(texts["text"])
        chosen = pc.is_in(texts["id"], value_set=targets["id"].combine_chunks()).to_pylist()
        found: tuple[list, list] = ([np.empty(0, np.uint64)], [np.empty(0, np.uint64)])
        for text, is_target in zip(texts["text"], chosen):
            found[is_target].append(bigrams.grams(text.as_py()).ravel())
        (others, n_others), (wanted, n_wanted) = (
            np.unique(np.concatenate(f), return_counts=True) for f in found)
        grams = np.union1d(others, wanted)
        counts = np.zeros((2, len(grams)), np.int64)
        counts[0, np.searchsorted(grams, wanted)] = n_wanted
        counts[1, np.searchsorted(grams, others)] = n_others
        counts[1] += counts[0]
        ranges = (grams >> np.uint64(32)) * np.uint64(chunks) >> np.uint64(32)
        edges = np.searchsorted(ranges, np.arange(chunks + 1, dtype=np.uint64))
        rows = [(texts["chunk"][0].as_py(), k, packed_numbers(np.diff(grams[a:b], prepend=np.uint64(0))),
                 packed_numbers(counts[0, a:b]), packed_numbers(counts[1, a:b]))
                for k, (a, b) in enumerate(zip(edges, edges[1:]))] if len(texts) else []
        return pa.table([pa.array(c, t) for c, t in zip(
            list(zip(*rows)) or [[]] * 5, (pa.int64(), pa.int64(), *[pa.binary()] * 3))],
            ["chunk", "range", "grams", "t", "b"])

    return docs.groupBy("chunk").cogroup(target.groupBy("chunk")).applyInArrow(
        count, "chunk long, range long, grams binary, t binary, b binary")


def _corpus_counts(sent: DataFrame) -> DataFrame:
    """The counts of ``_chunk_counts`` added up over all chunks, for the grams that each chunk has.

    Adds ``size``: how many distinct words the range has, and how often they occur in target
    documents and in all.
    """
    def add(rows: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpacked_numbers(g.as_py(), np.uint64), dtype=np.uint64) for g in rows["grams"]]
        edges = np.cumsum([len(p) for p in parts])[:-1]
        grams, at = np.unique(np.concatenate(parts), return_inverse=True)
        words, sums, size = grams % np.uint64(2) == 0, [], []
        for name in "tb":
            each = np.concatenate([unpacked_numbers(c.as_py(), np.int64) for c in rows[name]])
            total = np.bincount(at, each, len(grams)).astype(np.int64)
            size.append(int(total[words].sum()))
            sums.append([packed_numbers(p) for p in np.split(total[at], edges)])
        return pa.table([rows["chunk"], rows["range"], pa.array(sums[0], pa.binary()), pa.array(sums[1], pa.binary()),
                         pa.array([[int(words.sum()), *size]] * len(rows), pa.list_(pa.int64()))],
                        ["chunk", "range", "t", "b", "size"])

    return sent.groupBy("range").applyInArrow(add, "chunk long, range long, t binary, b binary, size array<long>")


def _losses(docs: DataFrame, counts: DataFrame, weight: float) -> DataFrame:
    """The losses per word of each document, from the counts of its chunk's grams.

    ``corpus_loss`` and ``target_loss`` leave the document's own words out of the counts of the
    corpus; ``own_target_loss`` does so for the target's too, which is right for documents that were
    counted there.  ``weight`` is how many words of evidence the shorter context counts for.  Texts
    without words have losses of 0.  ``target_words`` is how many words were counted there in all.
    """
    def score(texts: pa.Table, sums: pa.Table) -> pa.Table:
        bigrams, sums = Bigrams(texts["text"]), sums.sort_by("range")
        n, *totals = np.sum(sums["size"].to_pylist(), axis=0).tolist()
        table = [np.concatenate([unpacked_numbers(c.as_py(), np.int64) for c in sums[name]]) for name in "tb"]
        scale = totals[0] / totals[1] if totals[0] else 1.0
        each = [bigrams.grams(t.as_py()) for t in texts["text"]]
        lengths = [g.shape[1] for g in each]
        each = np.concatenate([g.ravel() for g in each])
        at = np.unique(each, return_inverse=True)[1]

        def loss(slots: np.ndarray, own: np.ndarray, row: int, factor: float) -> float:
            word, pair = np.maximum(table[row][slots] - own, 0) * factor
            total = max(totals[row] - (slots.shape[1] if own.any() else 0), 0) * factor
            before = np.concatenate(([total], word[:-1]))
            single = (word + 1) / (total + n)
            return float(-np.log((pair + weight * single) / (before + weight)).mean())

        rows, start = [], 0
        for length in lengths:
            slots, start = at[start:start + 2 * length].reshape(2, length), start + 2 * length
            if not length:
                rows.append((0, 0.0, 0.0, 0.0))
                continue
            _, which, times = np.unique(slots, return_inverse=True, return_counts=True)
            own = times[which].reshape(slots.shape)
            rows.append((length, loss(slots, own, 1, scale), loss(slots, own * 0, 0, 1.0), loss(slots, own, 0, 1.0)))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([texts["id"], pa.array(columns[0], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[1:]),
                         pa.array([totals[0]] * len(rows), pa.int64())],
                        ["id", "n_words", "corpus_loss", "target_loss", "own_target_loss", "target_words"])

    return docs.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        score, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, corpus_loss double, "
               "target_loss double, own_target_loss double, target_words long")


def score_documents(docs: DataFrame, target_ids: DataFrame, *, id_col: str = "doc_id",
                    text_col: str = "text", weight: float = 5.0, chunk_bytes: int = 8_000_000) -> DataFrame:
    """The id column, ``n_words``, ``target_loss``, ``corpus_loss`` and their difference, ``score``.

    ``target_ids`` has the ids of the target documents in its only column.  A document's own words
    never count for it.  Without target documents, and for texts without words, the score is 0.
    Null texts have no words; ids should be unique.  ``chunk_bytes`` is about how much text one task
    holds; it does not change the result.
    """
    ship_package(docs)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chunks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes + 1
    target = target_ids.toDF("id").select(F.col("id").cast(docs.schema["id"].dataType)) \
        .where("id is not null").distinct()  # grows with the corpus: never broadcast it
    chunk = F.pmod(F.when(F.col("id").isNotNull(), F.xxhash64("id")), F.lit(chunks)).alias("chunk")
    any_chunk = F.pmod(F.xxhash64("text"), F.lit(chunks))
    docs = docs.select(F.coalesce(chunk, any_chunk).alias("chunk"), "id", "text")
    counts = _corpus_counts(_chunk_counts(docs, target.select(chunk, "id"), chunks))
    losses = _losses(docs, counts, weight).join(target.toDF("__target"), F.col("id") == F.col("__target"), "left")
    loss = F.when(F.col("__target").isNull(), F.col("target_loss")).otherwise(F.col("own_target_loss"))
    score = F.when(F.col("target_words") == 0, 0.0).otherwise(loss - F.col("corpus_loss"))
    return losses.select(F.col("id").alias(id_col), "n_words", loss.alias("target_loss"), "corpus_loss", score.alias("score"))
