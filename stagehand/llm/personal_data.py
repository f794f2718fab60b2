"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns find what is written in the usual forms.  A character-level LSTM tagger with a CRF
adds what they miss, such as a phone number right before another number.  It is trained on
texts of the corpus with made-up numbers and addresses put in, whose places are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import map_batches
from stagehand.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Forms of each kind to learn from: ``0`` stands for a digit, ``a`` for a few letters.
FORMS = {
    "email": ("00@a0.a.a", "a.a@a.a", "a_a0@a-a.a", "a@a.a.a"),
    "ip": ("000.000.000.000", "00.00.000.00", "000.0.00.000", "00.000.00.0"),
    "card": ("0000000000000000", "0000 0000 0000 0000", "0000-0000-0000-0000", "000000000000000"),
    "phone": ("+0 (000) 000-0000", "+00 000 0000000", "(000) 000-0000", "+0-000-000-0000", "000-000-0000"),
}
LENGTH, STRIDE = 128, 64


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind: str, text: str) -> bool:
    """Whether what a pattern matched is of that kind, by its digits."""
    number = digits(text)
    if kind == "ip":
        parts = [p.lstrip("0") for p in text.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        return 12 <= len(number) <= 19 and passes_luhn(number)
    return 9 <= len(number) <= 15


_SHAPES = {"email": re.compile(r"[^\s@]+@[^\s@]+"), "ip": _IP, "card": re.compile("[0-9][0-9 -]+[0-9]"),
           "phone": re.compile(r"[+(0-9][0-9 ().-]+[0-9]")}


def plausible(text: str, start: int, kind: str, end: int) -> bool:
    """Whether a span that the tagger found can be of its kind: its form, digits and both neighbours."""
    found, around = text[start:end], text[max(0, start - 1):start] + text[end:end + 1]
    return bool(_SHAPES[kind].fullmatch(found)) and not any(c.isalnum() for c in around) \
        and (kind == "email" or holds(kind, found))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As if by one pattern, but in linear time: from each at sign to both sides."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            yield start, last
        else:
            last = max(last, at + 1)
        at = text.find("@", max(last, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: for each kind leftmost matches without overlap that hold."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for i, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), i, m.end()) for m in pattern.finditer(text) if holds(KINDS[i], m[0])]
    return sorted(found)


def _codes(text: str) -> np.ndarray:
    """ASCII as it is, other letters as one symbol; white space is a space."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.where(codes < 33, 32, np.minimum(codes, 127)).astype(np.int64)


def labelled_examples(texts: list[str], n: int = 1500, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts with made-up personal data put in, and a tag for each character.

    Tag 0 is ordinary text; kind k has tag 2k+1 for its first character and 2k+2 for the others.
    Often several items stand side by side.  Other numbers are put in as well, with tag 0.
    """
    random = np.random.default_rng(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def made_up(form: str, kind: str) -> str:
        out = "".join(str(random.integers(0, 10)) if c == "0" else
                      "".join(random.choice(list(letters), random.integers(2, 9))) if c == "a" else c for c in form)
        if kind == "ip":
            out = ".".join(str(int(p) % 256) for p in out.split("."))
        if kind == "card":  # the last digit makes the checksum right
            out = next(x for x in (out[:-1] + str(d) for d in range(10)) if passes_luhn(digits(x)))
        return out

    codes, tags = np.full((n, LENGTH), 32), np.zeros((n, LENGTH), np.int64)
    for row in range(n):
        text = texts[random.integers(len(texts))] if texts else ""
        start = int(random.integers(0, max(1, len(text) - LENGTH)))
        cut = int(random.integers(0, 90))
        line, marks = text[start:start + cut], [0] * len(text[start:start + cut])
        for _ in range(random.integers(0, 4)):
            kind = int(random.integers(0, 5))
            if kind == 4:
                item = str(random.integers(0, 10 ** int(random.integers(1, 9))))
                new = [0] * len(item)
            else:
                item = made_up(str(random.choice(FORMS[KINDS[kind]])), KINDS[kind])
                new = [2 * kind + 1] + [2 * kind + 2] * (len(item) - 1)
            gap = " " if line[-1:].strip() and (random.random() < 0.9 or kind) else ""
            line, marks = line + gap + item, marks + [0] * len(gap) + new
        rest = " " + text[start + cut:start + LENGTH]
        line, marks = (line + rest)[:LENGTH], (marks + [0] * len(rest))[:LENGTH]
        codes[row, :len(line)], tags[row, :len(line)] = _codes(line), marks
    return codes, tags


def train_tagger(docs: DataFrame, *, text_col: str = "text", max_texts: int = 500, steps: int = 250) -> Tagger:
    """A tagger trained on the driver, with the beginnings of at most ``max_texts`` texts as context.

    These are chosen by their hashes, so that the same texts always give the same tagger.
    """
    texts = [r[0] for r in docs.select(F.substring(F.col(text_col).cast("string"), 1, 2000).alias("t"))
             .where("t != ''").orderBy(F.xxhash64("t"), "t").limit(max_texts).collect()]
    tagger = Tagger(128, 2 * len(KINDS) + 1)
    tagger.train(*labelled_examples(sorted(texts)), steps=steps)
    return tagger


def _windows(codes: np.ndarray) -> np.ndarray:
    """Starts of the overlapping windows that hold a digit or an at sign.

    Every kind needs one of these, so no other window can have a find.
    """
    at = np.flatnonzero((codes >= 48) & (codes <= 57) | (codes == 64))
    return np.unique(np.concatenate((at // STRIDE, np.maximum(at // STRIDE - 1, 0)))) * STRIDE


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text.

    Windows overlap by half.  A span that touches a window's inner edge is left to the neighbour
    that has it whole; of the rest, those that more windows agree on win, then longer ones.
    """
    codes = [_codes(t) for t in texts]
    places = [(i, int(w)) for i, c in enumerate(codes) for w in _windows(c)]
    votes: list[dict[Span, int]] = [{} for _ in texts]
    for first in range(0, len(places), 1024):
        part = places[first:first + 1024]
        batch = np.full((len(part), LENGTH), 32)
        for row, (i, w) in enumerate(part):
            piece = codes[i][w:w + LENGTH]
            batch[row, :len(piece)] = piece
        tags = tagger.decode(batch)
        for row in np.flatnonzero(tags.any(1)).tolist():
            i, w = part[row]
            line, t = tags[row].tolist(), 0
            while t < LENGTH:
                if not (tag := line[t]):
                    t += 1
                    continue
                end, kind = t + 1, (tag - 1) // 2
                while end < LENGTH and line[end] == 2 * kind + 2:
                    end += 1
                whole = (t > 0 or w == 0) and (end < LENGTH or w + LENGTH >= len(codes[i]))
                if whole and w + end <= len(codes[i]) and plausible(texts[i], w + t, KINDS[kind], w + end):
                    span = (w + t, kind, w + end)
                    votes[i][span] = votes[i].get(span, 0) + 1
                t = end
    out = []
    for found in votes:
        kept: list[Span] = []
        for s in sorted(found, key=lambda s: (-found[s], s[0] - s[2], s)):
            if all(s[2] <= k[0] or k[2] <= s[0] for k in kept):
                kept.append(s)
        out.append(sorted(kept))
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The id column and ``spans``: ``start``, ``kind``, ``end`` (code points) and ``by_pattern``.

    Whole texts are searched.  The tagger adds only spans that overlap none of the patterns' finds.
    Null texts count as empty and get an empty list; repeated rows are each returned, and an empty table
    gives no rows.
    """
    docs = docs.select(id_col, F.col(text_col).cast("string"))
    fields = [("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("by_pattern", pa.bool_())]

    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for text, more in zip(texts, tagged_spans(tagger, texts)):
                base = pattern_spans(text)
                new = [s for s in more if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
                rows.append([{"start": a, "kind": KINDS[k], "end": b, "by_pattern": by}
                             for (a, k, b), by in sorted([(s, True) for s in base] + [(s, False) for s in new])])
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.struct(fields)))], [id_col, "spans"])
        return run

    return map_batches(docs, make, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, "
                                   "spans array<struct<start:int,kind:string,end:int,by_pattern:boolean>>")
