"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Every row stores its angles to a few reference directions.  By the triangle inequality, these angles
bound the angle between an anchor and a row, and with both norms their score.  Rows lie in tiles of
similar angles; a tile is scored only if its bounds overlap the scores that an anchor still looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.common import map_arrow, saved

#: Rows that share their bounds, rows and anchors handled at a time, and bytes of anchors sent to every task.
TILE, ROWS, ANCHORS, SENT = 128, 1 << 14, 256, 32_000_000
_NONE = np.iinfo(np.int64).min
#: Angles are computed to within this many radians, and bounds widened by it.
_SLACK = 1e-6


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int, fill: float = 0, kind: type = np.int64) -> np.ndarray:
    """One row for each list; shorter ones end in ``fill``."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    out = np.full((len(lists), width), fill, kind)
    out[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return out


def spread_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors out of ``vectors``, each far from those before it."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    chosen, nearest = [], np.full(len(units), -1.0)
    while len(chosen) < min(count, len(units)) and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles in radians; a vector of zeros has a right angle to everything."""
    norms = np.linalg.norm(vectors, axis=1)[:, None]
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1e-300), -1, 1))


class Tiles:
    """Rows in tiles of one label and similar angles, with bounds for their scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, angles: np.ndarray):
        nearest = angles.argmin(axis=1) if angles.shape[1] else np.zeros(len(ids), np.int64)
        near = angles.min(axis=1) if angles.shape[1] else nearest
        order = np.lexsort((near, nearest, labels))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), TILE)
        norms, angles = np.linalg.norm(self.vectors, axis=1), angles[order]
        self.norms = np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)
        self.angles = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
        self.first, self.last = (np.minimum.reduceat(self.labels, starts), np.maximum.reduceat(self.labels, starts))

    def bounds(self, norm: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have in each tile."""
        least, most = np.zeros((len(norm), len(self.first))), np.full((len(norm), len(self.first)), np.pi)
        for r in range(angles.shape[1]):
            a, low, high = angles[:, r, None], self.angles[0][:, r], self.angles[1][:, r]
            least = np.maximum(least, np.maximum(low - a, a - high))
            most = np.minimum(most, np.minimum(a + high, 2 * np.pi - a - low))
        least, most = np.cos(np.maximum(least - _SLACK, 0)), np.cos(np.minimum(most + _SLACK, np.pi))
        short, long = self.norms
        low = norm[:, None] * np.where(most < 0, long, short) * most
        high = norm[:, None] * np.where(least < 0, short, long) * least
        rounding = 1 + norm[:, None] * long * 1e-9
        return low - rounding, high + rounding


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole vectors, as 64-bit integers.

    Floating-point products are exact while no sum can reach 2^53.
    """
    most = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2 ** 52 else a @ b.T


class Search:
    """For each anchor and score window, the best ``k`` rows of the same or of other labels so far.

    ``low`` and ``high`` have a row for each anchor and a column for each window.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, angles: np.ndarray,
                 low: np.ndarray, high: np.ndarray, k: int, same: bool):
        self.ids, self.labels, self.vectors, self.angles = ids, labels, vectors, angles
        self.low, self.high, self.same = low, high, same
        self.norms = np.linalg.norm(vectors, axis=1)
        #: Anchors of one label and near one direction look for the same tiles.
        self.order = np.lexsort((angles.argmin(axis=1) if angles.shape[1] else ids, labels))
        self.scores = np.full((*low.shape, k), _NONE)
        self.found = np.zeros((*low.shape, k), np.int64)

    def add(self, tiles: Tiles) -> None:
        for start in range(0, len(self.order), ANCHORS):
            some = self.order[start:start + ANCHORS]
            least, most = tiles.bounds(self.norms[some], self.angles[some])
            # A full list looks only for scores that reach its last one.
            low = np.maximum(self.low[some], self.scores[some, :, -1])
            label = self.labels[some, None]
            wanted = (tiles.first <= label) & (tiles.last >= label) if self.same \
                else (tiles.first != label) | (tiles.last != label)
            overlaps = (least[:, None] <= self.high[some][..., None]) & (most[:, None] >= low[..., None])
            tile = (wanted & overlaps.any(axis=1)).any(axis=0)
            rows = np.flatnonzero(np.repeat(tile, TILE)[:len(tiles.ids)])
            if len(rows):
                scores = exact_scores(self.vectors[some], tiles.vectors[rows])
                for i, s in zip(some, scores):
                    self._keep(i, s, tiles.labels[rows], tiles.ids[rows])

    def _keep(self, i: int, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> None:
        right = (labels == self.labels[i]) == self.same
        if self.same:
            right &= ids != self.ids[i]
        for w, (low, high) in enumerate(zip(self.low[i], self.high[i])):
            best, k = self.scores[i, w], self.scores.shape[2]
            at = np.flatnonzero(right & (scores >= max(low, best[-1])) & (scores <= high))
            if len(at) > k:
                at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
            if len(at):
                old = best > _NONE
                s, n = np.concatenate((best[old], scores[at])), np.concatenate((self.found[i, w][old], ids[at]))
                order = np.lexsort((n, -s))[:k]
                self.scores[i, w, :len(order)], self.found[i, w, :len(order)] = s[order], n[order]


def _search(rows: DataFrame, anchors: DataFrame, k: int, same: bool, dim: int, refs: int, width: int) -> DataFrame:
    """``anchor``, ``window``, ``id`` and ``score``: the best ``k`` rows of each task.

    ``anchors`` has the columns of ``rows`` and ``low`` and ``high``, arrays of up to ``width`` window bounds.
    They are sent to the tasks in blocks of a bounded size, with a pass over all rows for each.
    """
    blocks = anchors.count() * dim * 8 // SENT + 1
    found = None
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        shared = rows.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            a = shared.value
            search = Search(a["id"].to_numpy(), a["label"].to_numpy(), _matrix(a["vector"], dim),
                            _matrix(a["angles"], refs, kind=float),
                            _matrix(a["low"], width, 1), _matrix(a["high"], width, 0), k, same)
            for b in batches:
                for start in range(0, b.num_rows, ROWS):
                    r = b.slice(start, ROWS)
                    search.add(Tiles(r["id"].to_numpy(), r["label"].to_numpy(), _matrix(r["vector"], dim),
                                     _matrix(r["angles"], refs, kind=float)))
            at = np.nonzero(search.scores > _NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(search.ids[at[0]]), pa.array(at[1]), pa.array(search.found[at]), pa.array(search.scores[at])],
                ["anchor", "window", "id", "score"])

        best = saved(map_arrow(rows, run, "anchor long, window long, id long, score long"), "best-scores")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "vector",
                        label_col: str = "label", anchor_step: int = 50, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, directions: int = 16) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within a window.

    ``vectors`` has whole numbers as ids, labels and components, and scores are inner products.  Anchors
    are the rows whose id is divisible by ``anchor_step``; an anchor's positives are the ``positives`` other
    rows of its label with the highest scores.  A negative's score lies between ``least`` and ``most`` percent
    of the positive's.  Ties go to the smaller id.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; anchors without positives or negatives have no rows.

    Rows with a null id, label, vector or component take no part, nor do vectors of a norm of 2^31 or more,
    whose scores could pass 64 bits.  Shorter vectors count as filled up with zeros.  Of rows that share an id, the one
    with the greatest label and vector counts.  Reference directions come from 512 rows with the smallest
    hashes; they decide only how much is skipped.  An empty table gives no rows.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x))
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<long>").alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull())) \
        .where(norm < 2.0 ** 31)
    n, dim = given.agg(F.count("*"), F.max(F.size("vector"))).first()
    dim = dim or 0
    sample = given.orderBy(F.xxhash64("id"), "id", "vector").select("vector").limit(512).toArrow()
    refs = spread_directions(_matrix(sample["vector"], dim).astype(float), directions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = angles_to(_matrix(b["vector"], dim), refs)
            sizes = pa.array(np.arange(len(b) + 1) * len(refs), pa.int32())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(sizes, found.ravel())],
                                             [*b.schema.names, "angles"])

    one = given.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    tasks = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, n // 500_000)
    rows = saved(map_arrow(one.repartition(tasks, "id"), measure,
                           "id long, label long, vector array<long>, angles array<double>"), "angles")
    anchors = rows.where(F.col("id") % anchor_step == 0)

    everything = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", _NONE + 1), ("high", -_NONE - 1))]
    best = saved(_search(rows, anchors.select("*", *everything), positives, True, dim, len(refs), 1)
                 .groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("best")),
                 "positives")

    def bound(percent: int, rounded: Callable[[Column], Column]) -> Column:
        return F.transform("best", lambda p: rounded(p["score"].cast("decimal(20,0)") * percent / 100).cast("long"))

    windows = anchors.join(best, F.col("id") == F.col("anchor")).select(
        *rows.columns, bound(least, F.ceil).alias("low"), bound(most, F.floor).alias("high"))
    found = _search(rows, windows, negatives, False, dim, len(refs), positives)
    return found.join(best, "anchor").withColumn("positive", F.get("best", F.col("window").cast("int"))).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"))
