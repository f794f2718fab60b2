"""Tell the language of texts with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram's vector is the product
of its letters' vectors, each permuted by its place; a text's vector is the sum over its
trigrams.  A language's prototype is the sum of its training texts' vectors scaled to length one,
and a text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.llm.common import map_arrow, map_batches

UNKNOWN = "und"


class TrigramVectors:
    """Text vectors of ``size`` dimensions; trigrams' vectors are kept for reuse, up to a bound."""

    def __init__(self, size: int = 512, seed: int = 7, remember: int = 50_000):
        self.size, self.seed, self.remember = size, seed, remember
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.table = np.empty((remember, size), np.int8)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            random = np.random.default_rng([self.seed, code])
            self.letters[code] = random.integers(0, 2, self.size, np.int8) * 2 - 1
        return self.letters[code]

    def _trigram(self, code: int) -> np.ndarray:
        a, b, c = code >> 42, code >> 21 & 0x1FFFFF, code & 0x1FFFFF
        return np.roll(self._letter(a), 2) * np.roll(self._letter(b), 1) * self._letter(c)

    def trigrams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The different letter trigrams and their counts; words are set off by single spaces."""
        text = (text or "").lower()
        if text.isascii():
            codes = np.frombuffer(text.encode(), np.uint8).astype(np.uint64)
            letter = (codes >= 97) & (codes <= 122)
        else:
            codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
            different, at = np.unique(codes, return_inverse=True)
            letter = np.array([chr(c).isalpha() for c in different.tolist()], bool)[at]
        if not letter.any():
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        codes = np.concatenate(([32], np.where(letter, codes, 32), [32])).astype(np.uint64)
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
        codes = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
        return np.unique(codes, return_counts=True)

    def text(self, text: str | None) -> np.ndarray | None:
        """The text's vector, or None if it has no letters."""
        codes, counts = self.trigrams(text)
        if not len(codes):
            return None
        total = np.zeros(self.size, np.float32)
        for start in range(0, len(codes), self.remember):
            part = codes[start:start + self.remember].tolist()
            if len(self.rows) + len(part) > self.remember and any(c not in self.rows for c in part):
                self.rows.clear()
            for c in part:
                if c not in self.rows:
                    self.table[len(self.rows)] = self._trigram(c)
                    self.rows[c] = len(self.rows)
            rows = self.table[[self.rows[c] for c in part]].astype(np.float32)
            total += counts[start:start + self.remember].astype(np.float32) @ rows
        return total


def train_profiles(labelled: DataFrame, *, text_col: str = "text", label_col: str = "lang",
                   per_language: int = 4000, size: int = 512) -> dict[str, np.ndarray]:
    """A prototype for each label, from about ``per_language`` of its texts.

    The texts are chosen by a hash of their content.  Tasks return sums, so the driver gets one
    vector for each language.  Null labels and texts without letters are left out.
    """
    labelled = labelled.select(F.col(label_col).cast("string").alias("label"),
                               F.col(text_col).cast("string").alias("text")).dropna()
    counts = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, per_language / n)))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("label")] * 1e6)

    def sums(batches):
        vectors, total = TrigramVectors(size), {}
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (v := vectors.text(text)) is not None:
                    total[label] = total.get(label, 0) + v / np.linalg.norm(v)
        for label, v in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([label]), pa.array([v.tolist()], pa.list_(pa.float64()))], ["label", "v"])

    parts = map_arrow(chosen, sums, "label string, v array<double>")
    rows = (parts.select("label", F.posexplode("v")).groupBy("label", "pos").agg(F.sum("col").alias("x"))
            .groupBy("label").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("v")).collect())
    return {r.label: np.array([x.x for x in r.v]) for r in rows}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], *, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The id column, ``lang_pred`` and ``score``, the cosine with that language's prototype.

    Whole texts are read.  A null text, one without letters and any text when there are no
    profiles get ``und`` and score 0.  Of equally similar languages the first by name wins.
    """
    docs = docs.select(id_col, F.col(text_col).cast("string"))
    names = sorted(profiles)
    prototypes = np.array([profiles[n] / np.linalg.norm(profiles[n]) for n in names], np.float32)
    size = prototypes.shape[1] if names else 1

    def make():
        vectors = TrigramVectors(size)

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            langs, scores = [], []
            for text in batch.column(1).to_pylist():
                v = vectors.text(text) if names else None
                norm = 0 if v is None else np.linalg.norm(v)
                if not norm:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = prototypes @ v / norm
                best = int(cosines.argmax())
                langs.append(names[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [id_col, "lang_pred", "score"])
        return run

    schema = StructType(docs.schema.fields[:1]).add("lang_pred", "string").add("score", "double")
    return map_batches(docs, make, schema)


def held_out(id_col: str | Column, folds: int = 5) -> Column:
    """True for the fifth of the documents that training leaves out."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(column.cast("string").cast("binary")) % folds == 0
