"""Delete blocks of lines that an earlier document already has.

Documents that overlap are found through lines they share; each such pair is aligned line by line
with patience diff, and the later document loses the blocks that both have in common.  What the
alignment leaves, such as passages that stand twice or in another order, is then searched for
blocks that stand anywhere in the earlier document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.common import let, map_batches, saved

_BASE = 0x9E3779B97F4A7C15


def common_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions of aligned equal lines, by patience diff.

    Equal lines at both ends are matched first.  Between them, the longest ascending run of lines
    that occur once on either side splits both texts, and each part is aligned in the same way.
    """
    matched, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        a0, a1, b0, b1 = parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {line: i for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1}
        unique = [(at[line], j) for j, line in enumerate(b[b0:b1], b0)
                  if in_b[line] == 1 and line in at]
        # Longest run that ascends on both sides: each pile keeps its last card and what it lay on.
        tops, cards = [], []
        for i, j in unique:
            k = bisect_left(tops, i, key=lambda c: cards[c][0])
            cards.append((i, j, tops[k - 1] if k else None))
            tops[k:k + 1] = [len(cards) - 1]
        card = tops[-1] if tops else None
        end_a, end_b = a1, b1
        while card is not None:
            i, j, below = cards[card]
            matched.append((i, j))
            parts.append((i + 1, end_a, j + 1, end_b))
            end_a, end_b, card = i, j, below
        if tops:
            parts.append((a0, end_a, b0, end_b))
    return sorted(matched)


class LineRuns:
    """A suffix automaton of a text's lines: knows every run of consecutive lines in it."""

    def __init__(self, lines: list[int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, last = [-1], [0], 0
        for line in lines:
            new, at = self._add({}, 0, self.length[last] + 1), last
            while at >= 0 and line not in self.next[at]:
                self.next[at][line] = new
                at = self.link[at]
            if at >= 0:
                to = self.next[at][line]
                if self.length[to] != self.length[at] + 1:
                    old, to = to, self._add(dict(self.next[to]), self.link[to], self.length[at] + 1)
                    self.link[old] = to
                    while at >= 0 and self.next[at].get(line) == old:
                        self.next[at][line] = to
                        at = self.link[at]
                self.link[new] = to
            last = new

    def _add(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def longest(self, lines: list[int]) -> list[int]:
        """For each line, how many lines up to it the longest run has that is in the text too."""
        out, at, n = [], 0, 0
        for line in lines:
            while at and line not in self.next[at]:
                at = self.link[at]
                n = self.length[at]
            if line in self.next[at]:
                at, n = self.next[at][line], n + 1
            out.append(n)
        return out


def repeated_blocks(earlier: list[int], later: list[int], sizes: list[int], least: int) -> list[int]:
    """Line numbers of the later text in common blocks of at least ``least`` characters.

    Blank lines have the value 0 and belong to the block around them.  Without the returned lines,
    the later text has no such block left.
    """
    a = [line for line in earlier if line]
    b = [j for j, line in enumerate(later) if line]
    out, block, last = set(), [], (-2, -2)
    for i, j in [*common_lines(a, [later[j] for j in b]), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(sizes[b[x]] for x in block) >= least:
                out.update(range(b[block[0]], b[block[-1]] + 1))
            block = []
        block.append(j)
        last = i, j
    known, runs = set(a), None
    while True:
        b = [j for j in b if j not in out]
        size = most = 0
        for j in b:
            size = size + sizes[j] if later[j] in known else 0
            most = max(most, size)
        if most < least:
            return sorted(out)
        runs, before = runs or LineRuns(a), len(out)
        ends = [0, *accumulate(sizes[j] for j in b)]
        for x, n in enumerate(runs.longest([later[j] for j in b]), 1):
            if n and ends[x] - ends[x - n] >= least:
                out.update(range(b[x - n], b[x - 1] + 1))
        if len(out) == before:
            return sorted(out)


def linking_keys(texts: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """For each text (``id``, ``lines``, ``sizes``), the distinct hashes by which others are found.

    Odd ones are for runs of lines: from each line on, and up to each line, the shortest run of at
    least ``least`` characters.  Every line of a common block of that size is in such a run within
    the block.  Even ones are for single lines that are shorter.
    """
    lines, sizes = (texts[c].flatten().to_numpy() for c in ("lines", "sizes"))
    text = np.repeat(np.arange(len(texts)), texts["lines"].value_lengths().to_numpy())
    lines, sizes, text = (x[lines != 0] for x in (lines.astype(np.uint64), sizes, text))
    each, ends = np.arange(len(lines)), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    past = np.searchsorted(ends, ends[:-1] + least)
    begin = np.searchsorted(ends, ends[1:] - least, "right") - 1
    on, up_to = past <= np.searchsorted(text, text, "right"), begin >= np.searchsorted(text, text)
    start, end = np.concatenate((each[on], begin[up_to])), np.concatenate((past[on], each[up_to] + 1))
    up, down = (np.cumprod(np.full(len(lines), x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(lines * up, dtype=np.uint64)))
    runs = (sums[end] - sums[start]) * down[start]
    short = sizes < least
    keys = np.concatenate(((runs ^ runs >> np.uint64(32)) | np.uint64(1), lines[short] & ~np.uint64(1)))
    text = np.concatenate((text[start], text[short]))
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return pa.RecordBatch.from_arrays([texts["id"].take(pa.array(text[new])), pa.array(keys[new].view(np.int64))],
                                      ["id", "line"])


def repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   rare: int = 20, least: int = 40) -> DataFrame:
    """The id column, ``version`` (the text's hash) and ``lines``: numbers of the lines that earlier
    documents already have.

    Every line, and every run of lines that just reaches ``least`` characters, points to the first
    document that has it, so a group of copies gives one pair for each copy.  A document is aligned
    with the first documents of all its runs, however frequent, as each may be a block by itself.
    Shorter lines count if they are rare: found in at most ``rare`` documents, or the rarest of all
    that the document shares.  Blocks of under ``least`` characters stay.  Only documents that lose lines are returned.
    """
    text = F.col(text_col).cast("string")
    lines = F.transform(F.split(text, "\n", -1), lambda x: F.trim(F.translate(x, "\r\t", "  ")))

    texts = saved(docs.where(F.length(text) >= least).select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
        F.transform(lines, lambda x: F.when(x == "", 0).otherwise(F.xxhash64(x))).alias("lines"),
        F.transform(lines, F.length).alias("sizes")), "lines")
    kind = texts.schema["id"].dataType.simpleString()
    each = map_batches(texts.select("id", "lines", "sizes"), lambda: lambda batch: linking_keys(batch, least),
                       f"id {kind}, line long")
    # Stored, so that the join below has its own shuffle and can split a very frequent line.
    first = saved(each.groupBy("line").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                  .where("n > 1"), "first-lines")
    shared = each.join(first, "line").where("first < id") \
        .withColumn("rarest", F.min("n").over(Window.partitionBy("id")))
    pairs = shared.where((F.col("n") <= rare) | (F.col("n") == F.col("rarest")) | (F.col("line") % 2 != 0)) \
        .select("id", "first").distinct()
    pairs = (pairs.join(texts, "id").select(F.col("id").alias("later"), "version", "first", "lines", "sizes")
             .join(texts.select(F.col("id").alias("first"), F.col("lines").alias("earlier")), "first")
             .select("later", "version", "earlier", "lines", "sizes"))

    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [repeated_blocks(*row, least)
                     for row in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            return pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found, pa.list_(pa.int32()))], ["id", "version", "lines"])
        return run

    return (map_batches(pairs, make, f"id {kind}, version long, lines array<int>").where(F.size("lines") > 0)
            .select("id", "version", F.explode("lines").alias("line")).distinct()
            .groupBy("id", "version").agg(F.collect_list("line").alias("lines")).withColumnRenamed("id", id_col))


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          rare: int = 20, least: int = 40) -> DataFrame:
    """All rows and columns of ``docs``, with repeated blocks of lines taken out of the text.

    Adds ``lines_removed``.  Every line stays in the first document that has it (by id).  A text
    may become empty; null and short texts stay as they are.  A row that is repeated as a whole is
    cleaned alike each time, texts that share an id are not compared with each other, and rows with
    a null id are left alone.  An empty table gives no rows.
    """
    found = repeated_lines(docs, id_col=id_col, text_col=text_col, rare=rare, least=least) \
        .select(F.col(id_col).alias("__id"), F.col("version").alias("__version"), F.col("lines").alias("__lines"))
    kept = let(F.split(F.col(text_col), "\n", -1), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__lines")), lambda i: lines[i]), "\n"))
    removed = F.coalesce(F.size("__lines"), F.lit(0))
    columns = [F.when(F.col("__lines").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_col
               else F.col(c) for c in docs.columns if c != "lines_removed"]
    same = (F.col(id_col) == F.col("__id")) & (F.xxhash64(F.col(text_col).cast("string")) == F.col("__version"))
    return docs.join(found, same, "left") \
        .select(*columns, F.when(F.col("__lines").isNull(), 0).otherwise(removed).alias("lines_removed"))
