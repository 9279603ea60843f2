"""Removing personal data, and words that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern.
Each distinct value is a protected entity, and so are a mail domain, a kind of
data and the fact that a document holds any at all: most values stand in one
document only, but these recur. The words of the documents that hold an entity
are then weighed by information: how much of the entity's own information (the
surprise of meeting it in a document) is known once the word has been read. This
is their pointwise mutual information over all documents, as a share of the
entity's. A word that discloses more than ``DISCLOSED`` of it, in at least
``SUPPORT`` documents of different content, is replaced by a general term
wherever it occurs. Entities that stand for many values meet many words by
chance, so what speaks for a word is lowered by ``DOUBT`` standard deviations
there, which hardly matters for a word met often. Copies of a document are one
content, so one that was merely copied gives no evidence.

All of it is DataFrame expressions. The patterns are written so that they
never try a stretch of text twice, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.joins import if_small
from playmart.session import new_run_dir

DISCLOSED = 0.8
SUPPORT = 3
DOUBT = 1.64
KINDS = ("email", "ip", "card", "phone", "term")

PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?=\.[A-Za-z0-9-])(?:(?!\.(?![A-Za-z0-9-]))[A-Za-z0-9.-])*+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:(?![\x20-](?![0-9]))[\x20\x2D0-9])*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without this can't hold the kind at all.
_SIGN = {"email": "@", "ip": ".", "phone": "+"}
_VALID = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: F.forall(F.split(x, r"\."), lambda n: n.rlike(r"^0*+(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")),
    "card": lambda x: F.length(F.translate(x, " -", "")).between(14, 19) & F.call_function("luhn_check", F.translate(x, " -", "")),
    "phone": lambda x: F.length(F.translate(x, "+ ().-", "")).between(10, 15),
}
_SPANS = "array<struct<start:int,kind:int,stop:int,value:string>>"


def _located(found: str, gaps: str, kind: int) -> Column:
    """Where matches stand, from the matches and the lengths of the text between them."""
    return F.expr(f"""aggregate(sequence(0, size({found}) - 1), named_struct('at', 0, 'out', cast(array() AS {_SPANS})),
        (done, i) -> named_struct('at', done.at + {gaps}[i] + length({found}[i]), 'out', concat(done.out, array(named_struct(
            'start', done.at + {gaps}[i], 'kind', {kind}, 'stop', done.at + {gaps}[i] + length({found}[i]), 'value', {found}[i])))),
        done -> done.out)""")


def _with_spans(docs: DataFrame, name: str, pattern: Column, kind: int, holds: Column, valid=None) -> DataFrame:
    """Add the spans of ``pattern`` in ``text`` as an array column."""
    none = F.array().cast("array<string>")
    docs = docs.withColumn("_found", F.when(holds, F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(none))
    if kind == KINDS.index("card"):  # most matches are short numbers
        docs = docs.withColumn("_any", F.exists("_found", valid))
    else:
        docs = docs.withColumn("_any", F.size("_found") > 0)
    docs = docs.withColumn("_gaps", F.when(F.col("_any"), F.transform(F.split("text", pattern, -1), F.length)))
    spans = F.when(F.col("_any"), _located("_found", "_gaps", kind)).otherwise(F.array().cast(_SPANS))
    return docs.withColumn(name, F.filter(spans, lambda s: valid(s["value"])) if valid else spans).drop("_found", "_any", "_gaps")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (text and other columns) with ``base``: its emails, addresses, cards and phones in order.

    A span is start, kind, stop and value; positions count code points from 0,
    and ``kind`` is the place in ``KINDS``. Null texts become empty.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    for name, pattern in PATTERNS.items():
        docs = _with_spans(docs, f"_{name}", F.lit(pattern), KINDS.index(name), F.col("text").contains(_SIGN[name]) if name in _SIGN else F.lit(True), _VALID[name])
    own = [f"_{name}" for name in PATTERNS]
    return docs.withColumn("base", F.array_sort(F.concat(*own))).drop(*own)


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}")))


#: What a document's spans disclose: each value, its mail domain, its kind, and that there is any.
_ENTITIES = """array_distinct(flatten(transform(base, s -> array(
    named_struct('name', s.value, 'many', false), named_struct('name', if(s.kind = 0, substring_index(s.value, '@', -1), ''), 'many', true),
    named_struct('name', string(s.kind), 'many', true), named_struct('name', '', 'many', true)))))"""


def disclosing_words(found: DataFrame) -> DataFrame:
    """(doc_id, terms): the words of each document that disclose a protected entity of the corpus.

    ``found``: doc_id, text and base. Documents without such words have no row.
    """
    total = found.count()
    outside = F.aggregate("base", F.col("text"), lambda text, s: F.replace(text, s["value"], F.lit(" ")))
    held = found.where(F.size("base") > 0).select(F.expr(_ENTITIES).alias("entities"), _words(outside).alias("words"), F.xxhash64("text").alias("content"))
    held = held.groupBy("content").agg(F.count("*").alias("n"), F.any_value("entities").alias("entities"), F.any_value("words").alias("words")).checkpoint()
    held = held.select(F.explode("entities").alias("entity"), "words", "n")
    entities = held.groupBy("entity").agg(F.sum("n").alias("documents"), F.count("*").alias("contents"))
    entities = entities.where((F.col("contents") >= SUPPORT) & (F.col("documents") < total)).select("entity", "documents").checkpoint()
    words = held.join(if_small(entities.select("entity")), "entity").select("entity", "n", F.explode("words").alias("term"))
    pairs = words.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contents"))
    pairs = pairs.where(F.col("contents") >= SUPPORT).join(if_small(entities), "entity").checkpoint()
    terms = found.select("doc_id", F.explode(_words(F.col("text"))).alias("term"))
    own = terms.join(if_small(pairs.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("holders"))
    sure = F.col("together") * F.when(F.col("entity.many"), 1 - DOUBT / F.sqrt("contents")).otherwise(1)
    share = F.log(sure * total / (F.col("holders") * F.col("documents"))) / F.log(F.lit(total) / F.col("documents"))
    chosen = pairs.join(own, "term").where(share > DISCLOSED).select("term").distinct().checkpoint()
    return terms.join(if_small(chosen), "term").groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and other columns) with personal data and disclosing words replaced in ``text``.

    Adds ``base`` and ``spans`` (base spans and those of disclosing words, in
    order, positions in the input text). An email becomes ``[email]`` and so
    on; a disclosing word becomes the general ``[term]``. Null and empty
    texts become empty texts without spans; rows of one doc_id share their
    disclosing words; rows without doc_id have none.
    """
    own = [c for c in docs.columns if c not in ("base", "spans")]
    # Searched once and stored, since the corpus statistics and the replacement both read the spans.
    spark, located = docs.sparkSession, find_personal_data(docs.select(own))
    path = new_run_dir(spark, "personal-data")
    located.write.option("compression", "zstd").parquet(path)
    found = spark.read.schema(located.schema).parquet(path)
    terms = disclosing_words(found.where("doc_id IS NOT NULL").select("doc_id", "text", "base"))
    found = found.join(if_small(terms.withColumnRenamed("terms", "_terms")), "doc_id", "left")
    pattern = F.concat(F.lit(r"(?i)(?<![\p{L}\p{N}])(?:"), F.array_join(F.coalesce("_terms", F.array(F.lit("-"))), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    found = _with_spans(found.withColumn("_pattern", pattern), "_more", F.col("_pattern"), KINDS.index("term"), F.col("_terms").isNotNull())
    found = found.withColumn("spans", F.array_sort(F.concat("base", "_more")))
    names = ", ".join(f"'[{k}]'" for k in KINDS)
    clean = F.expr(f"""aggregate(spans, named_struct('at', 0, 'out', ''),
        (done, s) -> named_struct('at', greatest(done.at, s.stop), 'out', CASE WHEN s.start < done.at THEN done.out
            ELSE concat(done.out, substring(text, done.at + 1, s.start - done.at), array({names})[s.kind]) END),
        done -> concat(done.out, substring(text, done.at + 1)))""")
    found = found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))
    return found.select(*own, "base", "spans")


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.stop)), ',')")
