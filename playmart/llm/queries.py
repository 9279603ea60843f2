"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (decontamination, divergence, language_model, licences, near_duplicates, nearest_vectors, packing, privacy, repeated_passages,
                          resampling, support_vectors, token_store, toxicity)
from playmart.llm.joins import if_small
from playmart.session import new_run_dir
from playmart.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bit_plane_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as bit planes and describe what reads back."""
    path = new_run_dir(spark, "token-planes")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.read_tokens(spark, path, digest=True)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items whose ten-word passages occur in each document."""
    return decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mixture_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each with the sources' common mixture."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def cross_entropy_difference(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document is like those labelled as good than like the whole corpus."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return language_model.cross_entropy_difference(read_table(spark, folder, "documents"), good)


def nearest_vectors_found(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def _fold(folds: int) -> Column:
    """A document's part of ``folds``, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = read_table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = support_vectors.fit(docs.join(if_small(known), "doc_id"), support_vectors.style)
    return _judged(support_vectors.score(docs, model, support_vectors.style), _fold(5) == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = read_table(spark, folder, "labels").where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    return _judged(toxicity.toxicity(docs, known), _fold(4) == 2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, and the words that disclose it."""
    found = privacy.sanitise(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = {k}))").cast("long").alias(f"n_{kind}") for k, kind in enumerate(privacy.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(privacy.spans_text("base"), 256).alias("base_sha256"), privacy.spans_text("spans").alias("spans"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of fifty words that an earlier one holds."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words are like the benchmark's."""
    drawn = resampling.importance_resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document, and how much they ask of a reader."""
    found = licences.find_licences(read_table(spark, folder, "documents"))
    places = F.transform(F.filter("notices", lambda n: n["phrase"]), lambda n: n["start"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(F.filter("notices", lambda n: n["phrase"])).alias("base_labels"), labels(F.col("notices")).alias("labels"), F.col("demand").alias("score"))
