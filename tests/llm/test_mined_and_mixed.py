"""Hard negatives, source mixing and phrase mining against plain Python versions, on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagehand.llm import collocations, hard_negatives, jobs, mixing


def saved_table(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


# --- hard negatives

def plain_negatives(rows):
    """(vec_id, vector, label) rows to the expected result, one anchor at a time."""
    rows = [(i, [math.floor(256 * x) for x in v], (lab + 1) % 10 if i % 7 == 0 else lab) for i, v, lab in rows
            if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, la in rows:
        if a % 50:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(va, v)), i, lab) for i, v, lab in rows if i != a))
        for s, p, _ in [x for x in scored if x[2] == la][:5]:
            fit = [(i, -n) for n, i, lab in scored if lab != la and 50 * -s <= 100 * -n <= 95 * -s][:3]
            out += [(a, p, rank, i, -s, n) for rank, (i, n) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("clustered", [False, True])
def test_hard_negatives_equal_brute_force(spark, tmp_path, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "TILE", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = []
    for i in range(900):
        v = rng.normal(size=6) if not clustered else centres[i % 4] * rng.uniform(.2, 2) + rng.normal(size=6) * .05
        rows.append((i, [float(np.float32(x)) for x in v], int(rng.integers(4))))
    copy = rows[3][1]  # a vector that a third of the rows share, so that ids decide
    rows = [(i, copy if i % 3 == 0 and clustered else v, lab) for i, v, lab in rows]
    rows += [(900, None, 1), (901, [1.0] * 6, None), (902, [1.0] * 5 + [None], 1), (903, [float("nan")] * 6, 1),
             (904, [float("inf")] * 6, 2), (950, [0.0] * 6, 2), (951, [0.0] * 6, 2), (1000, [1.0] * 6, 77)]
    path = saved_table(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<float>, label int")
    got = sorted(map(tuple, jobs.hard_negative_rows(spark, path).collect()))
    assert got == plain_negatives(rows)
    assert len(got) > 50


def test_hard_negatives_need_several_passes_and_scores_past_floating_point(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SENT", 64)
    rows = [(i, i % 3, [(1 << 29) + i * (-1) ** i, i, 1]) for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(df, anchor_step=10, least=0, most=100).collect()
    for r in got:
        a, p, n = (rows[r[c]][2] for c in ("anchor_id", "positive_id", "negative_id"))
        assert r.positive_score == sum(x * y for x, y in zip(a, p))
        assert r.negative_score == sum(x * y for x, y in zip(a, n)) <= r.positive_score
    assert {r.anchor_id for r in got} == {0, 10, 20, 30}


def test_hard_negatives_of_odd_rows(spark):
    schema = "vec_id long, label int, vector array<long>"
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 1, [1]), (0, None, [1]), (1, 1, None), (2, 1, [None]), (3, 1, [1 << 40]), (50, 1, []), (51, 1, [])]
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema)).count() == 0
    # A row that is repeated, or whose id has another vector too, counts once.
    rows = [(50, 1, [10, 0]), (1, 1, [10, 0]), (1, 1, [10, 0]), (1, 1, [1, 0]), (2, 2, [6]), (2, 2, [6]), (3, 3, [9, 5])]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in sorted(got)] == [(50, 1, 1, 3, 100, 90), (50, 1, 2, 2, 100, 60)]


# --- mixing

def plain_targets(sizes):
    """Source sizes to targets, by sharing out the excess until no target is too high."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        total = sum(weight[s] for s in order if s not in full)
        target = {s: 2 * sizes[s] if s in full else rest * weight[s] / total for s in order}
        over = {s for s in order if s not in full and target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


def mixed_rows(rng):
    sources = ["b", "a", "Z", "é", None, "", "only short"]
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(3, 1.2))), rng.choice(sources[:6] + ["a"] * 6)) for i in range(3000)]
    return rows + [(3000, None, "a"), (3001, "", "b"), (3002, " \n\t", "empty"), (3003, "one two", "only short"),
                   (3004, "x " * 30_000, "é"), (None, "no id", "a"), (7, "same id", "b")]


def test_mix_comes_near_its_targets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 16)
    rows = mixed_rows(random.Random(3))
    path = saved_table(spark, tmp_path, "documents", rows, "doc_id long, text string, source string")
    df = spark.read.parquet(f"{path}/documents.parquet")
    got = mixing.mix_sources(df).collect()
    again = mixing.mix_sources(df.repartition(7).withColumn("size", F.lit("a column of the same name"))).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))

    sizes, biggest = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        n = len((text or "").split())
        sizes[source] += n
        biggest[source] = max(biggest[source], n)
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").split())) for i, t, _ in rows)
    assert all(r.taken % r.size == 0 and r.taken <= 2 * r.size if r.size else r.taken == 0 for r in got)
    targets, taken = plain_targets(sizes), defaultdict(int)
    by_size = defaultdict(list)
    source_of = {i: s for i, _, s in rows if i not in (7, None)}
    for r in got:
        if r.doc_id in source_of:
            source = source_of[r.doc_id]
            assert (r.source_size, r.target) == (sizes[source], pytest.approx(targets[source]))
        by_size[r.source_size, r.target].append(r.taken)
    for (size, target), values in by_size.items():
        sources = [s for s in sizes if sizes[s] == size]
        assert abs(sum(values) - target) <= max(biggest[s] for s in sources) / 2 + 1e-6
    assert abs(sum(r.taken for r in got) - 1.5 * sum(sizes.values())) < .02 * sum(sizes.values())


def test_each_document_gets_its_expected_copies_on_average(spark):
    """Over many sources that are alike, long and short documents are taken equally often."""
    rows = [(s * 10 + i, "w " * (40 if i == 0 else 10), f"{s:04}") for s in range(1500) for i in range(10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df, weights=(1,), share=.5).withColumn("long", F.col("size") > 10) \
        .groupBy("long").agg(F.avg(F.col("taken") / F.col("size"))).collect()
    assert {r[0]: round(r[1], 1) for r in got} == {False: .5, True: .5}


def test_mix_of_repeated_rows_and_of_none(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).count() == 0
    got = mixing.mix_sources(spark.createDataFrame([(1, "a b", "s")] * 1000 + [(2, "a", "t")], schema)).collect()
    assert len(got) == 1001
    assert abs(sum(r.taken for r in got) - 1.5 * 2001) <= 1
    assert {r.taken for r in got if r.doc_id == 1} == {2, 4}


# --- phrases

def plain_phrases(rows, least=10, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for g, a in f.items():
            if len(g) > 1 and a >= least and not any(
                    len(g) == 2 and g in (h[:2], h[1:]) and b >= least and 2 * b >= a for h, b in f.items() if len(h) == 3):
                score, _, l, r = min((10**6 * a * a // (f[g[:k]] * f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g)))
                found.append((-score, -a, " ".join(g).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def phrase_rows():
    rng = random.Random(8)
    words = ["New", "york", "city", "Ünder", "ünder", "the", "a", "x\0y", "\N{NO-BREAK SPACE}", "日本", "it's", "-"]
    ends = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\f", ";", "?!", ": "]
    rows = [("".join(w + rng.choice(ends) for w in rng.choices(words, range(1, 13), k=rng.randrange(60))),
             rng.choice(["en", "en", "en", "fr", None, "und"])) for _ in range(250)]
    return rows + [(None, "en"), ("", "fr"), (" .\n", "de"), ("solo " * 30, "it")] + [("Again and again we meet", "en")] * 12


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_plain_counts(spark, tmp_path, monkeypatch, small):
    rows = phrase_rows()
    path = saved_table(spark, tmp_path, "documents", rows, "text string, lang string")
    if small:  # many ranges of hashes, and a filter that lets nearly everything through
        df = spark.read.parquet(f"{path}/documents.parquet").select("lang", "text").where("text is not null").fillna("und")
        grams = collocations.frequent_grams(df, part_bytes=500, most_bits=8)
        monkeypatch.setattr(collocations, "frequent_grams", lambda *_, **__: grams)
    got = sorted(map(tuple, jobs.phrases_by_language(spark, path).collect()))
    assert got == plain_phrases(rows)
    assert len(got) > 30


def test_long_texts_are_counted_in_slices(monkeypatch):
    rows = [(lang or "und", text) for text, lang in phrase_rows() if text is not None]
    batch = pa.RecordBatch.from_pylist([{"lang": lang, "text": text} for lang, text in rows])

    def counts():
        total = Counter()
        for grams in collocations._chunks([batch]):
            for r in grams.rows(np.arange(len(grams.grams))).to_pylist():
                total[r["lang"], r["phrase"]] += r["n"]
        return total

    whole = counts()
    monkeypatch.setattr(collocations, "SLICE", 30)
    monkeypatch.setattr(collocations, "CHUNK", 100)
    assert counts() == whole
    assert len(list(collocations._chunks([batch]))) > 100


def test_phrases_of_no_rows(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    stream = np.concatenate((rng.integers(0, 100_000, 20_000), np.repeat(np.arange(200_000, 200_050), 10)))
    rng.shuffle(stream)
    summary = collocations.Summary(len(stream) // 10 + 1)
    for part in np.array_split(stream.astype(np.uint64), 40):
        keys, counts = np.unique(part, return_counts=True)
        summary.merge([keys], [counts])
        assert len(summary.keys) <= summary.capacity
    truth = Counter(stream.tolist())
    held = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert summary.missing < 10
    assert all(n - summary.missing <= held.get(k, 0) <= n for k, n in truth.items())
    assert {k for k, n in truth.items() if n >= 10} <= held.keys()
