"""Resampling, source divergence and licence notices against plain versions, on small made-up rows."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.llm import divergence, licences, queries, resampling, words

SCHEMA = "doc_id long, text string, lang string, source string, score string, n string, block string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows(seed=3, count=160):
    """Repeated lines and texts, nulls, empty and long texts, odd characters."""
    r = random.Random(seed)
    known = "The the, red Green-blue stone river's cloud É éa 日本 x1y 42 (light) music\tpaper and or with 'MIT License' CC BY-NC".split(" ")
    lines = [" ".join(r.choices(known, k=r.randint(0, 9))) for _ in range(40)]
    texts = [None, "", " \n\n", "one", "x" * 70_000, " ".join(r.choices(known, k=30_000))]
    texts += [r.choice(["\n", "\n\n", "\r\n"]).join(r.choices(lines, k=r.randint(1, 12))) for _ in range(count)]
    return [(i, t, r.choice(["en", "en", "de", None]), r.choice(["a", "b", "c", "", None]), "own", "own", "own") for i, t in enumerate([*texts, texts[-1]])] + [
        (900, "1 2 3", "fr", "a", "", "", ""), (901, None, "fr", "b", "", "", "")]


def folder(spark, path, docs, benchmark=()):
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(benchmark), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def features(text, longest):
    w = WORD.findall((text or "").translate(LOWER))
    return [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def plain_draw(rows, target, percent=10, longest=1, buckets=10_000):
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest))

    s, t = count(r[1] for r in rows), count(target)
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    out = []
    for r in rows:
        own = [gain[zlib.crc32(f.encode()) % buckets] for f in features(r[1], longest)]
        weight = sum(own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{r[0]}".encode()).hexdigest()[:8], 16)
        out.append([r[0], len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(features(r[1], 1))])
    able = sorted((x for x in out if x[5] >= 20), key=lambda x: (-x[3], x[0]))
    for k, x in enumerate(able[: percent * len(able) // 100]):
        x[4] = k + 1
    return sorted(map(tuple, out))


def test_draw_equals_plain_version(spark, tmp_path):
    rows, target = made_up_rows(), ["red stone river river", None, "", "éa 日本 MUSIC"]
    got = queries.target_resampling(spark, folder(spark, tmp_path, rows, [(str(i), t) for i, t in enumerate(target)]))
    assert sorted(map(tuple, got.collect())) == plain_draw(rows, target)


@pytest.mark.parametrize("longest", [2, 4])
def test_draw_by_longer_features_counts_runs_over_line_breaks(spark, longest):
    rows, target = made_up_rows(5), ["red stone river river", "cloud é\néa"]
    got = resampling.importance_resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), 50, longest, 500)
    got = got.select("doc_id", "n_features", "weight", "score", "rank", "n_words").collect()
    assert sorted(map(tuple, got)) == plain_draw(rows, target, 50, longest, 500)


def test_draw_from_nothing_and_for_nothing(spark):
    rows = made_up_rows()
    docs, none = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)
    assert resampling.importance_resample(none, docs).count() == 0
    got = resampling.importance_resample(docs, none).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
    assert sorted(map(tuple, got.collect())) == plain_draw(rows, [])


def test_checksums_of_stretches():
    data = np.frombuffer(bytes(range(256)) * 3, np.uint8)
    start = np.array([0, 5, 9, 100, 0, 700, 7])
    end = np.array([0, 6, 73, 165, 768, 768, 71])
    assert resampling.crc32s(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]
    assert resampling.crc32s(data, start[:0], end[:0]).tolist() == []


def plain_divergence(rows, least=3, top=200):
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        own = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang, source].update(own)
        held[lang].update(set(own))
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        counts[lang, None] = sum((counts[lang, s] for s in names), Counter())
        share = {}
        for s in [*names, None]:
            total = sum(counts[lang, s][t] for t in kept)
            share[s] = {t: 1 + 10**9 * (counts[lang, s][t] + 1) // (total + len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // q
        for s in names:
            pairs = [(o, sum(gap(share[s][t], share[o][t]) for t in kept)) for o in names if o != s]
            terms = [(t, gap(share[s][t], share[None][t])) for t in kept if counts[lang, s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(found[: top if part == "term" else None])]
    return sorted(out)


@pytest.mark.parametrize("compared", [20_000, 5])
def test_divergence_equals_plain_version(spark, tmp_path, monkeypatch, compared):
    monkeypatch.setattr(divergence, "COMPARED_WORDS", compared)
    rows = made_up_rows()
    path = folder(spark, tmp_path, rows)
    assert sorted(map(tuple, queries.source_divergence(spark, path).collect())) == plain_divergence(rows)
    assert [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), 1, 3).where("part = 'term' AND rank > 3").collect()] == []


def test_words_add_up_over_blocks(spark, monkeypatch):
    """A word in several chunks of a document counts that document once, however many parts there are."""
    monkeypatch.setattr(divergence, "PART_BYTES", 20_000)
    rows = made_up_rows()
    want = defaultdict(lambda: [0, 0])
    for _, text, lang, source, *_ in rows:
        for t, n in Counter(t.translate(LOWER) for t in TERM.findall(text or "")).items():
            want[lang or "", source or "", t][0] += 1
            want[lang or "", source or "", t][1] += n
    got = divergence.term_counts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.lang, r.source, r.term): [r.n_docs, r.n] for r in got} == want and len(got) == len(want)


def test_divergence_without_rows_or_words(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "en", "a", "", "", ""), (2, "7 8", "en", "b", "", "", ""), (3, "rare", "de", None, "", "", "")]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_phrase_places_equal_plain_version(spark, tmp_path):
    rows = made_up_rows(8)
    rows += [(1000 + i, t, "", "", "", "", "") for i, t in enumerate([
        "cc by cc by CC-BY", "the apache", "license of mit License", "GNU General Public License mit.license", "cc", "by", "mit licenses mitlicense"])]
    want = []
    for i, text, *_ in rows:
        own = WORD.findall((text or "").translate(LOWER))
        at = sorted((k, label) for p, (label, _) in licences.PHRASES.items() for k in range(len(own)) if own[k : k + len(p.split())] == p.split())
        want.append((i, len(own), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at}))))
    got = queries.licence_notices(spark, folder(spark, tmp_path, rows)).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)
    assert licences.find_licences(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text, labels, demand", [
    ("// SPDX-License-Identifier: (MIT OR GPL-3.0-or-later) AND Apache-2.0\nint mit;", "apache-2.0,gpl-3.0,mit", 0.2),
    ("SPDX-License-Identifier: MIT OR GPL-3.0-or-later AND Apache-2.0", "apache-2.0,gpl-3.0,mit", 0.1),
    ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", "gpl-2.0", 0.35),
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0", 0.9),
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0", 0.2),
    ("Licensed under the MIT License or the GNU General Public License, version 3.", "gpl,gpl-3.0,mit", 0.1),
    ("Dieser Text kommt mit Bildern.", "", 0.0),
    ("Licensed under nothing we know.\nAll rights reserved", "proprietary", 1.0),
    ("licensed under ((( or and ) with", "", 0.0),
])
def test_licence_expressions(spark, tmp_path, text, labels, demand):
    row = queries.licence_notices(spark, folder(spark, tmp_path, [(1, text, "", "", "", "", "")])).first()
    assert (row.labels, round(row.score, 6)) == (labels, demand)


def test_evaluation_equals_nested_form():
    """Random expressions against Python's own precedence, with "or" as +, "and" as * and brackets kept."""
    r = random.Random(1)

    class Asks(float):
        __add__ = lambda a, b: Asks(min(a, b))
        __mul__ = lambda a, b: Asks(max(a, b))

    def build(depth):
        if not depth or r.random() < 0.3:
            return [r.choice([0.1, 0.2, 0.5, 0.9])]
        left, right = build(depth - 1), build(depth - 1)
        both = [*left, r.choice(["and", "or"]), *right]
        return ["(", *both, ")"] if r.random() < 0.5 else both

    for _ in range(200):
        tokens = build(4)
        code = " ".join({"and": "*", "or": "+"}.get(x, x if isinstance(x, str) else f"Asks({x})") for x in tokens)
        assert licences.evaluate(tokens) == eval(code, {"Asks": Asks})
    for odd in itertools.product(["(", ")", "or", "with", 0.5], repeat=4):
        assert 0 <= licences.evaluate(list(odd)) <= 0.5


def test_spaced_words_keep_order():
    import pyarrow as pa
    split = words.split_words(pa.array(["a  bc!", None, "é-d"]), words.ALPHANUMERIC)
    spaced = words.spaced_words(split)
    assert spaced.data.tobytes().decode() == "a bc é d " and spaced.end.tolist() == [1, 4, 7, 9]
