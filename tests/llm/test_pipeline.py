"""Stages of the corpus pipeline on small made-up folders."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("toxic", [None, 1, 0])
def test_all_documents_stay_without_labels_of_both_kinds(spark, tmp_path, toxic):
    docs = spark.createDataFrame([(i, f"plain words of text {i}") for i in range(20)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [] if toxic is None else [(i, toxic) for i in range(5)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 20


def test_new_documents_are_judged_by_the_labelled_ones(spark, tmp_path):
    """Made-up insults mark the toxic texts."""
    rows = [(i, f"the {'moron' if i % 2 else 'river'} of page {i}", i % 2) for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    known.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    new = spark.createDataFrame([(900, "what a moron"), (901, "what a river")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, new, str(tmp_path)).collect()] == [901]


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents whose other columns are called like the operators' results."""
    plain = [f"the {w} river runs past house {w} and garden {w} in town {w} until evening" for w in "abcdefgh"]
    passage = " ".join(f"question{k}" for k in range(12))
    texts = [*plain, plain[0], None, "", f"so {passage} here", "write to someone@example.org about the river", "what a moron he is, moron", "what a moron"]
    rows = [(i, t, f"s{i % 2}", i * 10, i * 0.5, f"b{i}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, source string, n_words long, score double, base string, hit_words long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int("moron" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_keep_clean_rows_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, folder)
        assert out.schema == docs.schema and stage(spark, docs.limit(0), folder).count() == 0
        rows = out.collect()
        left[name] = {r.doc_id for r in rows}
        for r in rows:
            same = [c for c in docs.columns if c != "text" or name != "personal data"]
            assert [r[c] for c in same] == [before[r.doc_id][c] for c in same]
    everything = set(before)
    assert everything - left["near duplicates"] == {8} and everything - left["benchmark decontamination"] == {11}
    assert left["personal data"] == everything and left["toxicity"] >= set(range(8))


def test_whole_pipeline_packs_what_is_left(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert {1, 2, 9, 10, 12} <= {r.doc_id for r in out.collect()} and not {8, 11} & {r.doc_id for r in out.collect()}
