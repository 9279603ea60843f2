"""Each operator against a plain version of it, on small made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import counts as counts_of
from playmart.llm import (decontamination, graph, language_model, near_duplicates, nearest_vectors, packing, privacy, queries,
                          repeated_passages, support_vectors, token_store, tokens, toxicity)

WORDS = "red green blue stone river cloud light music paper house garden window silver copper".split()
DOCS = "doc_id long, source string, text string, n_words string, score string"


def prose(seed, count):
    r = random.Random(seed)
    return [r.choice(WORDS) + r.choice(["", "", "s", "er", "ly"]) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, nulls, empty and long texts."""
    base, passage = prose(1, 200), prose(2, 60)
    out = [None, "", "  \n ", "one", "Two words", " ".join(base), " ".join(base), " ".join(base[:150] + ["changed"] + base[151:])]
    out += [" ".join(prose(10 + k, 80) + passage + prose(30 + k, 20)) for k in range(6)]
    return [*out, " ".join(prose(99, 20000)), "x" * 50000, "é日本 " * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, ["a", "b", None][i % 3], t, "own", "own") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(texts, name, end):
    from tokenizers import Tokenizer
    return [e.ids + [end] for e in Tokenizer.from_file(tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    r = random.Random(4)
    odd = ["".join(r.choice(["a", "B", "'s", " ", "  ", "\n", "é", "́", "7", "#", " ", "<|endoftext|>", "\x1f", "ς"]) for _ in range(25)) for _ in range(500)]
    ids, counts = tokens.TextEncoder(tokenizer(name)).encode(pa.array([None, "", *odd]))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [x[:-1] for x in expected_ids([None, "", *odd], name, 0)]


@pytest.mark.parametrize("unit", ["bit", "byte"])
def test_token_store_round_trip(spark, docs, texts, empty, tmp_path, unit):
    token_store.write_tokens(docs, str(tmp_path / "t"), tokenizer("word_bpe_49k.json"), 2, unit)
    rows = token_store.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    want = expected_ids(texts, "word_bpe_49k.json", 2)
    assert [r.ids for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    token_store.write_tokens(empty, str(tmp_path / "none"), tokenizer("word_bpe_49k.json"), 2, unit)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("weights", [None, {"a": 3.0, "b": 1.0}])
def test_packing_places_each_id_once(docs, texts, empty, weights, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_SEQUENCES", 4)
    rows = packing.pack(docs, tokenizer("byte_bpe_50k.json"), 0, 1024, weights).collect()
    for i, ids in enumerate(expected_ids(texts, "byte_bpe_50k.json", 0)):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4")) == r.ids_crc32 for r in own)
    for s in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 1024
    assert packing.pack(empty, tokenizer("byte_bpe_50k.json"), 0).count() == 0


def test_near_duplicates_are_those_of_all_pairs(docs, texts, empty):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group] if group[j] < group[i] else [group[i] if g == group[j] else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("alone", [0, graph.LAST_LINKS])
def test_components_of_a_long_chain(spark, monkeypatch, alone):
    monkeypatch.setattr(graph, "LAST_LINKS", alone)
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.component) for r in graph.components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_components_of_random_links():
    r = random.Random(2)
    for size in (1, 30, 400):
        links = [(r.randrange(size) * 7, r.randrange(size) * 7) for _ in range(size)]
        want = {x: x for link in links for x in link}
        while any(want[a] != want[b] for a, b in links):
            for a, b in links:
                want[a] = want[b] = min(want[a], want[b])
        batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*links)], names=["a", "b"])
        got = [x for rows in graph._finish(iter([batch, batch.slice(0, 0)])) for x in rows.to_pylist()]
        assert {x["node"]: x["component"] for x in got} == want


def test_repeated_passages_are_those_of_all_windows(docs, texts, empty):
    first, got = {}, {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for i, t in enumerate(texts):
        w = (t or "").split()
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                gone[k : k + 50] = [True] * 50
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_benchmark_words_are_those_of_all_windows(spark, docs, texts, empty):
    items = [(1, texts[5][40:300].upper()), (2, "two words"), (3, None), (None, texts[9][500:700]), (3, "...")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = [re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower()) for t in texts]
    got = {r.doc_id: r for r in decontamination.find_benchmark(docs, bench).collect()}
    for i, w in enumerate(words):
        hit, found = set(), set()
        for item, t in items:
            p = re.findall(r"[a-z0-9]+", (t or "").lower())
            for a in range(max(len(p) - 9, 1)) if p else ():
                for k in range(len(w)):
                    if w[k : k + len(p[a : a + 10])] == p[a : a + 10]:
                        hit |= set(range(k, k + len(p[a : a + 10])))
                        found.add("null" if item is None else str(item))
        assert (got[i].n_words, got[i].hit_words, got[i].item_ids) == (len(w), sorted(hit), sorted(found))
    assert decontamination.contamination(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(empty, bench).count() == 0


@pytest.mark.parametrize("cell_rows", [nearest_vectors.CELL_ROWS, 15])
def test_nearest_vectors(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(nearest_vectors, "CELL_ROWS", cell_rows)
    r = np.random.default_rng(0)
    rows = [(i, r.normal(size=8).round(3).tolist()) for i in range(600)] + [(600 + i, [1.0] * 8) for i in range(30)]
    odd = [(900, None), (950, [0.0] * 8), (951, [1.0, None] + [0.0] * 6), (952, [float("nan")] * 8), (953, [1.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got, hits = nearest_vectors.nearest(frame, F.col("vec_id") % 50 == 0).collect(), 0
    m = np.array([v for _, v in rows])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    for q in range(0, 630, 50):
        own = sorted((x for x in got if x.query_id == q), key=lambda x: x["rank"])
        assert [x["rank"] for x in own] == [1, 2, 3, 4, 5]
        assert np.allclose([x.score for x in own], [m[x.vec_id] @ m[q] for x in own])
        hits += len({x.vec_id for x in own} & set([i for i in np.lexsort((np.arange(630), -(m @ m[q]).round(12))) if i != q][:5]))
    assert hits >= 0.9 * 5 * 13
    assert nearest_vectors.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_each_query_meets_each_vector_of_its_leaf_once():
    r = np.random.default_rng(4)
    part, asks = r.integers(0, 1 << 40, 300), np.arange(300) % 3 == 0
    row, cell = nearest_vectors._cells(part, asks, np.full(300, 7), 4)
    met = Counter((a, b) for c in range(28) for a in row[cell == c] if asks[a] for b in row[cell == c] if not asks[b])
    assert len(met) == 100 * 200 and set(met.values()) == {1}


def test_language_model_prefers_target_text(spark, docs, texts, empty):
    got = {r.doc_id: r for r in language_model.cross_entropy_difference(docs, spark.createDataFrame([(8,), (9,), (None,)], "doc_id long")).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == [len((t or "").split()) + 1 for t in texts]
    assert got[10].score < got[16].score
    assert language_model.cross_entropy_difference(empty, docs.select("doc_id")).count() == 0


@pytest.mark.parametrize("part_tokens", [language_model.PART_TOKENS, 300])
def test_language_model_equals_plain_version(spark, part_tokens):
    """Made-up words: 1200 of equal frequency and ending, half of them only in target texts, and one in all texts."""
    rows = [(i, "the the of " + " of the ".join(f"w{(i % 2) * 600 + (i * 37 + k) % 600}xyz" for k in range(60))) for i in range(240)]
    rows += [(240, None), (3, "the same id of another text"), (None, "no id")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).checkpoint()
    out = language_model.cross_entropy_difference(frame, frame.where("doc_id % 2 = 1 AND doc_id < 200"), part_tokens=part_tokens).collect()
    got = {(r.doc_id, r.n_tokens): r for r in out}
    assert len(out) == len(got) == len(rows)
    assert max(got[i, 182].score for i in range(201, 240, 2)) < min(got[i, 182].score for i in range(200, 240, 2))
    own_counts = []
    words, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for i, t in rows:
        own = ["", *(t or "").split(), ""]
        own_counts.append((own, Counter(own[1:]), Counter(zip(own, own[1:]))))
        for k in range(1 + (i is not None and i % 2 == 1 and i < 200)):
            words[k].update(own[1:])
            pairs[k].update(own_counts[-1][2])
    part, size = words[1].total() / words[0].total(), words[1].total() + len(words[0])
    for (i, _), (own, mine, my_pairs) in zip(rows, own_counts):
        for k, name, scale, taken in ((0, "background_loss", part, 1), (1, "target_loss", 1, i is not None and i % 2 == 1 and i < 200)):
            w = lambda a: scale * (words[k][a] - taken * mine[a])
            loss = [-math.log((scale * (pairs[k][a, b] - taken * my_pairs[a, b]) + 50 * (w(b) + 1) / size) / (w(a) + 50)) for a, b in zip(own, own[1:])]
            assert math.isclose(got[i, len(loss)][name], sum(loss) / len(loss), abs_tol=1e-4)


def test_language_model_judges_target_documents_like_others(spark):
    """Made-up texts of one kind, each with a word of its own; half of them are the target."""
    frame = spark.createDataFrame([(i, " ".join([*prose(i, 80), *[f"name{i}"] * 5])) for i in range(200)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.cross_entropy_difference(frame, frame.where("doc_id % 2 = 1")).collect()}
    assert abs(np.mean([got[i] for i in range(1, 200, 2)]) - np.mean([got[i] for i in range(0, 200, 2)])) < 0.05


def test_classifiers_find_held_out_rows(spark):
    """Made-up insults, a third of them disguised, mark the toxic texts."""
    r, rows = random.Random(5), []
    for i in range(900):
        bad = i % 3 == 0
        word = r.choice(["moron", "m0r0n", "m o r o n", "mooooron"]) if bad and i % 9 == 0 else "moron"
        rows.append((i, " ".join(prose(i, 40) + [word] * bad + prose(-i, 10)), int(bad)))
    rows += [(900, None, None), (901, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.toxicity(frame.select("doc_id", "text"), frame.where("doc_id % 4 != 0").select("doc_id", "label"))
    got = {x.doc_id: x.score for x in scored.collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == bool(y) for i, _, y in rows[:900] if i % 4 == 0]
    assert sum(right) >= 0.95 * len(right)
    model = support_vectors.fit(frame.limit(0), support_vectors.style)
    assert model.score(support_vectors.style(pa.array(["a text", None]))).tolist() == [0.5, 0.5]


def test_personal_data_and_disclosing_words(spark, empty):
    """Made-up people and numbers."""
    rows = [(i, f"{' '.join(prose(i, 9))} Zebulon zeb@mail.example.com {' '.join(prose(i + 50, 9))}") for i in range(6)]
    rows += [(10 + i, " ".join(prose(i + 500, 30))) for i in range(60)]
    rows += [(100, "Ask Zebulon now"), (101, None), (102, "card 4111 1111-1111 1111, ip 1.2.3.4 or 1.2.3.400, +1 (017) 555-7713"), (103, "1" * 30000)]
    got = {r.doc_id: r for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100].text == "Ask [term] now"
    assert "[term] [email]" in got[0].text and got[101].text == "" and got[103].text == "1" * 30000
    assert got[102].text == "card [card], ip [ip] or 1.2.3.400, [phone]"
    assert all(got[10 + i].text == rows[6 + i][1] for i in range(60))
    assert privacy.sanitise(empty).count() == 0


def test_every_full_sequence_has_the_mixture(spark):
    """Twenty sources of different size."""
    rows = [(i, f"s{i % 20}", " ".join(prose(i, 300 + 40 * (i % 20)))) for i in range(200)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, source string, text string"), tokenizer("byte_bpe_50k.json"), 0).collect()
    size, got = Counter(), defaultdict(Counter)
    for p in pieces:
        size[p.doc_id % 20] += p.length
        got[p.sequence_id][p.doc_id % 20] += p.length
    full = [own for own in got.values() if own.total() == 1024]
    assert len(full) == size.total() // 1024
    assert all(abs(own[s] - 1024 * n / size.total()) <= 2 for own in full for s, n in size.items())


def test_names_in_signatures_disclose(spark):
    """Made-up people: a short name far before an address that always ends the text, and a text that was only copied."""
    rows = [(i, f"{' '.join(prose(i, 20))} Kim {' '.join(prose(i + 50, 20))} kim@mail.example.com") for i in range(6)]
    rows += [(10 + i, f"Quentin wrote {' '.join(prose(7, 20))} q@mail.example.com") for i in range(6)]
    rows += [(20 + i, " ".join(prose(i + 500, 40))) for i in range(80)] + [(200, "ask Kim or Quentin")]
    got = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[200] == "ask [term] or Quentin"
    assert all(" [term] " in got[i] and got[i].endswith(" [email]") for i in range(6))
    assert all(got[20 + i] == rows[12 + i][1] for i in range(80))


def test_insults_written_apart_are_restored(spark):
    """Made-up insults beside one-letter words and with look-alikes."""
    texts = ["you are a loser", "what a stupid idea", "such a loser and so stupid"] * 20 + [" ".join(prose(i, 30)) for i in range(50)]
    counts = np.zeros(28**4, np.int64)
    for b in toxicity.count_letters(iter([pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])])):
        for k, own in zip(b["slice"].to_pylist(), b["counts"].to_pylist()):
            own = np.frombuffer(own, np.int64)
            counts[k * counts_of.SLICE : k * counts_of.SLICE + len(own)] = own
    find = toxicity.features(spark.sparkContext.broadcast(toxicity.letter_prices(counts)))
    for text, word in [("what a l o s e r", "loser"), ("so s t u p 1 d", "stupid"), ("s t u p i d a l 0 s e r !", "loser")]:
        own, plain = find(pa.array([text, word]))
        assert np.isin(plain, own).any()


def test_words_that_announce_personal_data_disclose(spark):
    """Made-up people, each in one text only; a word that stands beside most of them, and one that met three by chance."""
    rows = [(i, f"{' '.join(prose(i, 20))} {'passcode' if i % 10 else 'plain'} {'chance' if i < 3 else ''} person{i}@mail{i}.example.com") for i in range(60)]
    rows += [(100 + i, " ".join(prose(i + 500, 40))) for i in range(1500)] + [(2000 + i, "take a chance") for i in range(2)] + [(3000, "a passcode = 77")]
    got = {r.doc_id: r for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[3000].text == "a [term] = 77" and got[2000].text == "take a chance" and " chance " in got[1].text
    assert all(("[term]" in got[i].text) == (i % 10 > 0) for i in range(60))
    assert all(got[100 + i].text == rows[60 + i][1] for i in range(1500))


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """Made-up numbers and addresses."""
    rows = [(1, "card 4111111111111111"), (2, "1.2.3.4 a@b.example 5.6.7.8"), (3, "+1 (017) 555-7713"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert got == {1: (0, 0, 1, 0, "card:5:21"), 2: (1, 2, 0, 0, "ip:0:7,email:8:19,ip:20:27"), 3: (0, 0, 0, 1, "phone:0:17"), 4: (0, 0, 0, 0, "")}
