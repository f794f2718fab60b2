"""Pack tokenised documents into fixed-length training sequences of balanced cost.

The cost of a sequence is the sum over its pieces of ``length + length^2 / (6 * width)``: the
linear part stands for the dense layers, the quadratic part for attention within a piece, in a
model of that hidden width.  Pieces are placed in descending length, each in the cheapest
sequence that still has room for it; a piece that fits nowhere whole is cut.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import kept, map_arrow

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes.

    For vocabularies that drop white space and never join tokens across it, a text's ids are
    its words' ids in a row.  Each different word is tokenised once and remembered; the memory
    is emptied when it holds ``remember`` words.  Control tokens written out in a text, such as
    ``<|endoftext|>``, have the ids that the vocabulary gives them.
    """

    def __init__(self, definition: str, remember: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.control = {t.content: array("I", [i]).tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.split_control = re.compile("(" + "|".join(map(re.escape, sorted(self.control, key=len, reverse=True))) + ")")
        # They are looked up before words are lower-cased; a word that is one only then is ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.remember = remember
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Give each word its ids.

        A word of a-z goes straight through the vocabulary's merges.  Others are tokenised
        together as one text, and each gets the ids that start inside it.
        """
        merges = self.tokenizer.model.tokenize
        others = []
        for w in words:
            if w.isalpha():  # bytes: a-z only
                self.known[w] = array("I", [t.id for t in merges(w.decode())]).tobytes()
            else:
                others.append(w)
        words, step = others, 20_000
        for i in range(0, len(words), step):
            part = words[i:i + step]
            text = b" ".join(part).decode()
            found = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            at = np.fromiter((a for a, _ in found.offsets), np.int64, len(ids))
            spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
            cuts = [*np.searchsorted(at, spaces).tolist(), len(ids)]
            last = 0
            for w, cut in zip(part, cuts):
                self.known[w] = ids[last:cut].tobytes()
                last = cut

    def encode(self, texts: list[str | None]) -> list[bytes]:
        marked = {i: self.split_control.split(t) for i, t in enumerate(texts) if t and any(c in t for c in self.control)}
        found = self._encode([None if i in marked else t for i, t in enumerate(texts)])
        for i, parts in marked.items():
            between = self._encode(parts[::2])
            found[i] = b"".join(x for pair in zip(between, [*map(self.control.get, parts[1::2]), b""]) for x in pair)
        return found

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        # The vocabulary is lower case; folding A-Z first makes more words alike.
        split = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
        if len(self.known) > self.remember:
            self.known.clear()
        known = self.known
        found = [list(map(known.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(f) if ids is None] if None in f else () for f in found]
        new = {words[i] for words, at in zip(split, gaps) for i in at}
        # A full stop or comma after a letter of a-z is a token of its own.
        ends = {w for w in new if w[-1:] in (b".", b",") and w[-2:-1].isalpha()}
        cores = {w[:-1] for w in ends} | (new - ends) | {b".", b","}
        self._learn(sorted(cores - known.keys()))
        for w in ends:
            known[w] = known[w[:-1]] + known[w[-1:]]
        for words, ids, at in zip(split, found, gaps):
            for i in at:
                ids[i] = known[words[i]]
        return [b"".join(ids) for ids in found]


class Packer:
    """Packs pieces block by block and keeps what is left over for the next.

    New sequences take their ids from ``numbers``, which a task's packers share.
    """

    def __init__(self, capacity: int, width: int, numbers: Iterator[int]):
        self.capacity, self.width, self.numbers = capacity, width, numbers
        self.waiting: list[tuple] = []  # (length, document, start, ids, tokens of the document)
        self.tokens = 0

    def _row(self, document, start: int, ids: bytes, total: int, sequence: int, offset: int):
        return document, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset

    def add(self, document, ids: bytes) -> Iterator[tuple]:
        """Full sequences come straight from a long document; the rest of it waits."""
        total, full = len(ids) // 4, 4 * self.capacity
        for a in range(0, len(ids) - full + 1, full):
            yield self._row(document, a // 4, ids[a:a + full], total, next(self.numbers), 0)
        if rest := len(ids) % full:
            self.waiting.append((rest // 4, document, (len(ids) - rest) // 4, ids[-rest:], total))
            self.tokens += rest // 4

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Fill as many sequences as the waiting pieces can; the last call places all of them."""
        n = -(-self.tokens // self.capacity) if last else self.tokens // self.capacity
        if not n:
            return
        room, cost, sequences = np.full(n, self.capacity), np.zeros(n), [*islice(self.numbers, n)]
        pieces, self.waiting = sorted(self.waiting, key=lambda p: -p[0]), []
        for length, document, start, ids, total in pieces:
            while length:
                fits = room >= length
                if not fits.any():
                    fits = room == room.max()
                i = int(np.where(fits, cost, np.inf).argmin())
                size = min(length, int(room[i]))
                if not size:  # every sequence is full
                    self.waiting.append((length, document, start, ids, total))
                    break
                yield self._row(document, start, ids[:4 * size], total, sequences[i],
                                self.capacity - int(room[i]))
                room[i] -= size
                cost[i] += size + size * size / (6 * self.width)
                length, start, ids = length - size, start + size, ids[4 * size:]
        self.tokens = sum(p[0] for p in self.waiting)


def pack_documents(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = 2048, end_id: int = 1,
                   width: int = 1024, block: int = 1 << 20, group_col: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    ``tokenizer`` is the path of a vocabulary file that drops white space.  A document is its
    token ids followed by ``end_id``; a null or empty text is that id alone.  Every id lies in
    exactly one piece, and all sequences of a task together leave less than one sequence's room
    free.  Tasks pack on their own, ``block`` tokens at a time, so memory doesn't grow with the table; sequence ids
    start at a task's number times 2^40.  Repeated rows are packed as often as they occur.
    An empty table gives no rows.  Returns the id column and ``PIECES``.

    With ``group_col``, such as the language, a sequence only holds documents that are equal in it (null equals null).
    That column comes last in the result, and a task leaves less than one sequence's room free for each group.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    groups = [group_col] if group_col else []
    docs = docs.select(F.col(id_col), F.col(text_col).cast("string"), *(F.col(g).cast("string") for g in groups))
    kind = docs.schema[0].dataType
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *groups]
    end = int(end_id).to_bytes(4, "little")
    memory = f"words of {tokenizer}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(memory, lambda: WordTokenizer(definition.value))
        numbers = count(TaskContext.get().partitionId() << 40)
        packers: dict[str | None, Packer] = {}
        id_type = None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:7]),
                 *(pa.array(c, pa.string()) for c in columns[7:])], names)

        def in_group(group: str | None, pieces: Iterator[tuple]) -> Iterator[tuple]:
            return (p + (group,) for p in pieces) if groups else pieces

        def packed(last: bool = False) -> list[tuple]:
            return [row for group, packer in packers.items() for row in in_group(group, packer.pack(last))]

        for b in batches:
            id_type = b.schema.types[0]
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                rows = []
                of = part.column(2).to_pylist() if groups else [None] * part.num_rows
                for document, group, ids in zip(part.column(0).to_pylist(), of, words.encode(part.column(1).to_pylist())):
                    if group not in packers:
                        packers[group] = Packer(capacity, width, numbers)
                    rows += in_group(group, packers[group].add(document, ids + end))
                if sum(p.tokens for p in packers.values()) >= block + capacity * (len(packers) - 1):
                    rows += packed()
                if rows:
                    yield batch(rows)
        if rows := packed(last=True):
            yield batch(rows)

    schema = ", ".join([f"`{id_col}` {kind.simpleString()}", PIECES, *(f"`{g}` string" for g in groups)])
    return map_arrow(docs, run, schema, keeps=memory)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
