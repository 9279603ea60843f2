"""Source divergence: how the words of each source differ from its language's and from other sources'.

Words are counted through the text between blanks. Each document's distinct
chunks are counted, every chunk that occurs anywhere is cut into words once,
and its words are joined back to the documents that hold the chunk. Most
chunks of a large corpus are rare, so they don't travel one by one: documents
are handled in blocks, and a row holds all chunks or words of a block that
share a part of the hash range. A block's words are added up together, so a
document with a word in several chunks counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.words import SPACED, Words, byte_codes, chunks, spaced_words, split_words, text_bytes
from playmart.session import new_run_dir

#: Text of one block of documents; a longer document is a block of its own.
BLOCK_BYTES = 16 << 20
BLOCK_DOCUMENTS = 1 << 16
#: Text whose chunks, and then words, one task sees together: a part of the hash range for each such amount.
PART_BYTES = 16 << 20
#: Words whose shares are compared at once, for all sources of a language.
COMPARED_WORDS = 20_000
#: Shares are whole billionths.
SCALE = 1_000_000_000

#: ASCII letters and every character beyond ASCII make words.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

_HELD = "block long, part int, chunks string, sizes binary, docs binary, times binary, origins array<struct<lang string, source string>>"
_ORIGINS = pa.list_(pa.struct([("lang", pa.string()), ("source", pa.string())]))
_CUT = "block long, part int, words string, sizes binary"
_ADDED = "part int, words string, places binary, docs binary, times binary, origins array<struct<lang string, source string>>"
_COUNTED = "lang string, source string, term string, n_docs long, n long, lang_n long"


def _strings(words: Words) -> pa.Array:
    """The words as an Arrow column."""
    spaced = spaced_words(words)
    ends = np.append(0, spaced.end + 1)
    return pc.binary_slice(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(spaced.end), [None, pa.py_buffer(ends), pa.py_buffer(spaced.data)]), 0, -1).cast(pa.large_string())


def _joined(texts: pa.Array, ends: np.ndarray) -> pa.Array:
    """Consecutive texts joined by line ends; ``ends`` tells where each run ends."""
    return pc.binary_join(pa.LargeListArray.from_arrays(np.append(0, ends), texts), pa.scalar("\n", texts.type)).cast(pa.string())


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of numbers as binary values."""
    values = np.ascontiguousarray(values, np.uint32)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(values)]).cast(pa.binary())


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """All numbers that ``_packed`` put into a column."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).astype(np.int64)


def _texts(column: pa.ChunkedArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts that ``_joined`` put into a column, and how many each row holds."""
    runs = pc.split_pattern(column.cast(pa.large_string()).combine_chunks(), "\n")
    return runs.flatten().dictionary_encode(), runs.value_lengths().to_numpy()


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indexes of runs of ``size`` that begin at ``start``, one run after another."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Where a new key begins in sorted rows."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


class _Block:
    """Distinct chunks of some documents, until they are written."""

    def __init__(self, number: int) -> None:
        self.number, self.size = number, 0
        self.origins: list[dict] = []
        self.held: list[tuple[np.ndarray, ...]] = []
        self.known: list[tuple[np.ndarray, pa.Array]] = []

    def add(self, batch: pa.RecordBatch) -> None:
        words = split_words(batch["text"], SPACED, fold=True)
        row = np.repeat(np.arange(len(batch)), words.counts())
        order = np.lexsort((words.code, row))
        new = _first_of_each(words.code[order], row[order])
        self.held.append((words.code[order][new], row[order][new] + len(self.origins), np.diff(np.append(new, len(order)))))
        code, at = np.unique(words.code, return_index=True)
        self.known.append((code, _strings(Words(words.data, words.start[at], words.end[at], np.array([0, len(at)]), code))))
        self.origins += [{"lang": a, "source": b} for a, b in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())]
        self.size += len(words.data)

    def rows(self, parts: int) -> pa.RecordBatch:
        """A row for each part of the hash range that has chunks, and one that names the documents' origins."""
        code, doc, times = (np.concatenate(x) for x in zip(*self.held))
        part = (code % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((code, part))
        code, doc, times, part = code[order], doc[order], times[order], part[order]
        new = _first_of_each(code)
        cut = _first_of_each(part[new])
        ends = np.append(cut[1:], len(new))[: len(cut)]
        held_ends = np.append(new, len(code))[ends]
        known, at = np.unique(np.concatenate([c for c, _ in self.known]), return_index=True)
        text = pa.concat_arrays([t for _, t in self.known]).take(pa.array(at[np.searchsorted(known, code[new])]))
        one = lambda array: pa.concat_arrays([array, pa.nulls(1, array.type)])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(cut) + 1, self.number)), pa.array(np.append(part[new][cut], -1), pa.int32()), one(_joined(text, ends)),
             one(_packed(np.diff(np.append(new, len(code))), ends)), one(_packed(doc, held_ends)), one(_packed(times, held_ends)),
             pa.concat_arrays([pa.nulls(len(cut), _ORIGINS), pa.array([self.origins], _ORIGINS)])],
            names=["block", "part", "chunks", "sizes", "docs", "times", "origins"])


def _hold_chunks(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for chunk in chunks(batch):
                for k in range(0, len(chunk), BLOCK_DOCUMENTS):
                    block.add(chunk.slice(k, BLOCK_DOCUMENTS))
                    if block.size >= BLOCK_BYTES or len(block.origins) >= BLOCK_DOCUMENTS:
                        yield block.rows(parts)
                        block = _Block(block.number + 1)
        if block.origins:
            yield block.rows(parts)

    return run


def _cut_chunks(table: pa.Table) -> pa.Table:
    """The words of all blocks' chunks in a part of the hash range; a chunk that many blocks hold is cut once."""
    text, held = _texts(table["chunks"])
    words = split_words(text.dictionary, LETTERS)
    which = text.indices.to_numpy()
    size = words.counts()[which]
    own = _strings(words).take(pa.array(_runs(words.first[which], size)))
    ends = np.cumsum(held)
    return pa.table({"block": table["block"], "part": table["part"], "words": _joined(own, np.append(0, np.cumsum(size))[ends]), "sizes": _packed(size, ends)})


def _add_words(parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Documents and occurrences of each word of a block by origin, in parts of the hash range."""

    def run(held: pa.Table, cut: pa.Table) -> pa.Table:
        origins = held.filter(pc.is_valid(held["origins"]))["origins"][0].as_py()
        places = sorted({(o["lang"], o["source"]) for o in origins})
        number = {o: k for k, o in enumerate(places)}
        origin = np.array([number[o["lang"], o["source"]] for o in origins])
        held = held.filter(pc.is_null(held["origins"])).sort_by("part")
        cut = cut.sort_by("part")
        if not held.num_rows:
            return pa.table({"part": pa.array([], pa.int32()), "words": pa.array([], pa.string()), **{k: pa.array([], pa.binary()) for k in ("places", "docs", "times")},
                             "origins": pa.array([], _ORIGINS)})
        # A part without any word is one empty text.
        cut_sizes = [np.frombuffer(x, np.uint32).astype(np.int64) for x in cut["sizes"].to_pylist()]
        text, n = _texts(cut["words"])
        wordless = np.array([not x.any() for x in cut_sizes])
        word = text.indices.to_numpy()[np.repeat(~wordless, n)].astype(np.int64)
        size, held_size = np.concatenate(cut_sizes), _numbers(held["sizes"])
        chunk = np.repeat(np.arange(len(size)), size)
        # Each word takes all places of its chunk.
        at = _runs((np.cumsum(held_size) - held_size)[chunk], held_size[chunk])
        key = np.repeat(word, held_size[chunk]) * len(origins) + _numbers(held["docs"])[at]
        order = np.argsort(key, kind="stable")
        key, times = key[order], _numbers(held["times"])[at][order]
        new = _first_of_each(key)
        times = np.add.reduceat(times, new) if len(new) else times
        word, doc = np.divmod(key[new], len(origins))

        data, first = text_bytes(text.dictionary)
        part = (byte_codes(data, first[:-1], first[1:]) % np.uint64(parts)).astype(np.int64) if len(data) else np.zeros(len(text.dictionary), np.int64)
        order = np.lexsort((origin[doc], word, part[word]))
        word, place, times = word[order], origin[doc][order], times[order]
        new = _first_of_each(word, place)
        docs = np.diff(np.append(new, len(word)))
        times = np.add.reduceat(times, new) if len(new) else times
        word, place = word[new], place[new]
        row = _first_of_each(part[word])
        ends = np.append(row[1:], len(word))[: len(row)]
        return pa.table({
            "part": pa.array(part[word][row], pa.int32()), "words": _joined(text.dictionary.take(pa.array(word)), ends),
            "places": _packed(place, ends), "docs": _packed(docs, ends), "times": _packed(times, ends),
            "origins": pa.array([[{"lang": a, "source": b} for a, b in places]] * len(row), _ORIGINS)})

    return run


def _keep_words(least_docs: int) -> Callable[[pa.Table], pa.Table]:
    """Words that enough documents of a language hold, with their counts by source."""

    def run(table: pa.Table) -> pa.Table:
        text, n = _texts(table["words"])
        known: dict[tuple[str, str], int] = {}
        own = [np.array([known.setdefault((o["lang"], o["source"]), len(known)) for o in origins]) for origins in table["origins"].to_pylist()]
        start = np.cumsum([0, *map(len, own)])[:-1]
        place = np.concatenate(own)[_numbers(table["places"]) + np.repeat(start, n)]
        number: dict[str, int] = {}
        lang = np.array([number.setdefault(a, len(number)) for a, _ in known])
        word, docs, times = text.indices.to_numpy().astype(np.int64), _numbers(table["docs"]), _numbers(table["times"])
        term = word * len(number) + lang[place]
        lang_docs, lang_n = (np.bincount(term, x, len(text.dictionary) * len(number)).astype(np.int64) for x in (docs, times))
        kept = lang_docs[term] >= least_docs
        group, back = np.unique(word[kept] * len(known) + place[kept], return_inverse=True)
        word, place = np.divmod(group, len(known))
        names = [pa.array([o[k] for o in known], pa.string()).take(pa.array(place)) for k in (0, 1)]
        return pa.table({
            "lang": names[0], "source": names[1], "term": text.dictionary.take(pa.array(word)).cast(pa.string()),
            **{k: np.bincount(back, x[kept], len(group)).astype(np.int64) for k, x in (("n_docs", docs), ("n", times))},
            "lang_n": lang_n[word * len(number) + lang[place]]})

    return run


def term_counts(docs: DataFrame, least_docs: int = 1) -> DataFrame:
    """Words of the texts of ``docs`` (text, lang, source), by language and source.

    Returns lang, source, term, n_docs (documents that hold the word), n (its
    occurrences) and lang_n (those in the whole language), for words that
    ``least_docs`` documents of the language hold. Words are runs of letters,
    lower-cased in A-Z. Null texts, languages and sources count as empty.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    parts = 1 + (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // PART_BYTES
    path = new_run_dir(spark, "held-chunks")
    texts.mapInArrow(_hold_chunks(parts), _HELD).write.option("compression", "zstd").parquet(path)
    held = spark.read.schema(_HELD).parquet(path)
    cut = held.where("chunks IS NOT NULL").select("block", "part", "chunks").groupBy("part").applyInArrow(_cut_chunks, _CUT)
    counted = held.drop("chunks").groupBy("block").cogroup(cut.groupBy("block")).applyInArrow(_add_words(parts), _ADDED)
    return counted.groupBy("part").applyInArrow(_keep_words(least_docs), _COUNTED)


def _share(count: Column, total: Column, kept: Column) -> Column:
    """One and the whole billionths that a word has of its source's words, with one added to every count."""
    up = (F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")).cast("decimal(38,0)")
    return F.call_function("div", up, (total + kept).cast("decimal(38,0)")) + 1


def _compare(table: pa.Table) -> pa.Table:
    """Divergence of all pairs of a language's sources, over some of its words."""
    base = table.filter(table["term"].is_null())
    sources = base["source"].to_pylist()
    number = {s: k for k, s in enumerate(sources)}
    own = table.filter(table["term"].is_valid())
    text = own["term"].combine_chunks().dictionary_encode() if own.num_rows else pa.array([], pa.string()).dictionary_encode()
    share = np.repeat(base["share"].to_numpy()[:, None], len(text.dictionary), axis=1)
    share[[number[s] for s in own["source"].to_pylist()], text.indices.to_numpy()] = own["share"].to_numpy()
    total = [((share[k] - share) ** 2 // share).sum(axis=1) for k in range(len(sources))]
    return pa.table({
        "lang": pa.array([table["lang"][0].as_py()] * len(sources) ** 2, pa.string()),
        "source": np.repeat(np.array(sources, object), len(sources)), "item": np.tile(np.array(sources, object), len(sources)),
        "value": np.concatenate(total).astype(np.int64),
    })


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """How far each source of ``docs`` (text, lang, source) is from the others of its language, and by which words.

    A language keeps the words that ``least_docs`` of its documents hold.
    Returns lang, source, part, item, value and rank. Part ``pair`` compares a
    source with each other one; part ``term`` lists up to ``top`` words that it
    uses more than its language does. Values are sums of squared differences of
    shares over the other side's share, in whole numbers; the highest comes
    first, ties by item. A source without words has all pairs, and no terms.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "term-counts")
    term_counts(docs, least_docs).write.parquet(path)
    terms = spark.read.schema(_COUNTED).parquet(path)

    langs = terms.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    path = new_run_dir(spark, "sources")
    sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "kept", "lang_total"]).write.parquet(path)
    sources = spark.read.schema("lang string, source string, total long, kept long, lang_total long").parquet(path)
    shares = terms.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("kept")))

    # Words are compared in parts of bounded size; each part has all sources, with the share of an unused word.
    parts = F.ceil(F.col("kept") / COMPARED_WORDS).cast("int")
    unused = sources.where("kept > 0").select(
        "lang", "source", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(None).cast("string").alias("term"),
        _share(F.lit(0), F.col("total"), F.col("kept")).alias("share"))
    used = shares.select("lang", "source", F.pmod(F.xxhash64("term"), parts).cast("int").alias("part"), "term", "share")
    compared = unused.unionByName(used).groupBy("lang", "part").applyInArrow(_compare, "lang string, source string, item string, value long")
    value = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item").join(value, ["lang", "source", "item"], "left")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", F.row_number().over(best))

    lang_share = _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    more = shares.withColumn("lang_share", lang_share).where("share > lang_share")
    gap = F.col("share") - F.col("lang_share")
    more = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("lang_share")).alias("value"))
    return pairs.unionByName(more.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
