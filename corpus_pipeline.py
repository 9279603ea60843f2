"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps, with the
columns of ``documents``, whatever their names; the last returns the pieces of
the sequences. Stages work on any columns beside doc_id, text and source. Null
and empty texts are clean and have no copies; rows that share an id stay or go
together as near duplicates; empty tables give empty results.
``run`` writes each stage's result below the session's shared folder and goes on from there, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import decontamination, near_duplicates, packing, privacy, toxicity
from playmart.llm.joins import if_small
from playmart.llm.queries import tokenizer_file
from playmart.llm.support_vectors import score
from playmart.session import new_run_dir
from playmart.sources.tables import read_table

TOXIC = 0.5
END_OF_TEXT = 50256


def _private(docs: DataFrame) -> DataFrame:
    """``docs`` with names of our own for all columns but id and text, which no operator's results can replace."""
    return docs.withColumnsRenamed({c: f"own_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")})


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their names."""
    return found.select(*[F.col(own).alias(c) for own, c in zip(_private(docs).columns, docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, judged by their restored spelling.

    What is toxic is learned from the folder's labelled documents, whichever
    ``docs`` are. If those don't show both kinds, all documents are kept.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model, features = toxicity.learn(read_table(spark, folder, "documents"), labels)
    if not model.learned:
        return docs
    return _restored(score(_private(docs), model, features, keep_text=True).where(F.col("score") < TOXIC), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    gone = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(if_small(gone), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = decontamination.find_benchmark(_private(docs), read_table(spark, folder, "benchmark"))
    return _restored(found.where(F.size("hit_words") == 0), docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with general terms for personal data and the words that disclose it; ``n_chars`` follows the text."""
    clean = _restored(privacy.sanitise(_private(docs)), docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, sources mixed evenly."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=END_OF_TEXT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
