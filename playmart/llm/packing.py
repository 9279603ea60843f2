"""Packing documents into training sequences with a controlled mixture of sources.

Every source is a queue of token ids. A sequence is filled by deficit round
robin: each source earns its share of the sequence's tokens and gives as many
to it, so every full sequence has the target mixture to within one or two
tokens of a source. Only this rounding is carried into the next sequence.

To run in parallel, the queues are cut at common points of their schedule:
group ``g`` of a source starts where the source's share has brought it after
``g`` groups, so the groups hold the same mixture, the deficits that a group
ends with are those of a rounding, and only each group's last sequence is
padded. Groups are equal in size however the sources are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.joins import if_small
from playmart.llm.tokens import crc_of_ids, encoder, with_end
from playmart.llm.words import chunks
from playmart.session import new_run_dir

GROUP_SEQUENCES = 1024
_QUEUED = "part int, source string, place long, doc_id long, doc_tokens long, ids binary"
_SLICES = "batch long, source string, place long, doc_id long, start long, doc_tokens long, share double, ids binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _queue(tokenizer: str, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sent = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for chunk in chunks(batch):
                ids, counts = with_end(*encoder(tokenizer).encode(chunk["text"]), end_id)
                sources, places = chunk["source"].to_pylist(), []
                for source, n in zip(sources, counts.tolist()):
                    places.append(sent[source])
                    sent[source] += n
                own = [x.tobytes() for x in np.split(ids.astype(kind), np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(chunk), pa.int32()), pa.array(sources, pa.string()), pa.array(places, pa.int64()), chunk["doc_id"], pa.array(counts), pa.array(own, pa.binary())],
                    names=["part", "source", "place", "doc_id", "doc_tokens", "ids"])

    return run


def _cut(groups: int, ends: np.ndarray | None, width: int):
    """Cut each document where a group of its source ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            columns = [batch[c].to_pylist() for c in ("source", "place", "doc_id", "doc_tokens", "rate", "ids")]
            for source, place, doc_id, n, rate, ids in zip(*columns):
                at = 0
                while at < n:
                    x = (place + at) / rate  # when the schedule comes to this id
                    g = int(x * groups) if ends is None else int(np.searchsorted(ends, x, side="right"))
                    g = min(g, groups - 1)
                    until = rate * ((g + 1) / groups if ends is None else ends[g])
                    stop = n if g == groups - 1 else min(n, max(at + 1, int(np.ceil(until)) - place))
                    rows.append((g, source, place + at, doc_id, at, n, rate, ids[width * at : width * stop]))
                    at = stop
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.binary())
            names = ["batch", "source", "place", "doc_id", "start", "doc_tokens", "share", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)], names=names)

    return run


def quotas(deficit: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """How many ids each source gives to a sequence: its deficit, rounded so that the sequence is full."""
    due = np.clip(np.floor(deficit).astype(np.int64), 0, left)
    while short := min(length, int(left.sum())) - int(due.sum()):
        sign = 1 if short > 0 else -1
        able = np.flatnonzero(left > due if short > 0 else due > 0)
        able = able[np.argsort(-sign * (deficit - due)[able], kind="stable")][: abs(short)]
        step = abs(short) // len(able)  # more than one if other sources have run dry
        due[able] += sign * np.minimum(step, (left - due if short > 0 else due)[able])
    return due


def _fill(length: int, stride: int, kind: str):
    """Deficit round robin over the queues of one group."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending"), ("place", "ascending")])
        group, doc, start, total = (table[c].to_pylist() for c in ("batch", "doc_id", "start", "doc_tokens"))
        ids = [np.frombuffer(x, kind) for x in table["ids"].to_pylist()]
        sources = table["source"].to_pylist()
        head = [i for i in range(len(sources)) if i == 0 or sources[i] != sources[i - 1]]
        tail, left = [*head[1:], len(sources)], np.zeros(len(head))
        for s, (a, b) in enumerate(zip(head, tail)):
            left[s] = sum(len(x) for x in ids[a:b])
        left = left.astype(np.int64)
        share, deficit, used = left / left.sum(), np.zeros(len(head)), [0] * len(ids)
        out, sequence = [], group[0] * stride
        while left.any():
            deficit += share * length
            due, offset = quotas(deficit, left, length), 0
            for s in np.flatnonzero(due).tolist():
                want = int(due[s])
                while want:
                    i = head[s]
                    n = min(want, len(ids[i]) - used[i])
                    own = ids[i][used[i] : used[i] + n]
                    out.append((doc[i], start[i] + used[i], n, crc_of_ids(own), total[i], sequence, offset))
                    used[i] += n
                    offset, want = offset + n, want - n
                    if used[i] == len(ids[i]):
                        head[s] += 1
            left, deficit, sequence = left - due, deficit - due, sequence + 1
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, weights: dict[str, float] | None = None) -> DataFrame:
    """Pack all of ``docs`` (doc_id, source, text) into sequences of at most ``length`` ids.

    Without ``weights`` each source has its own share of all ids, so every
    queue lasts to the end. With them, sources are served in these
    proportions (those not named get weight 1) until a queue runs dry, and
    the others go on among themselves; nothing is left out.

    Returns one row for each piece: doc_id, start and length within the
    document, crc32 of its ids, doc_tokens (the end id included), sequence_id,
    and offset in the sequence. A sequence that is not full is padded to
    ``length``, unless its size is a power of two. A null text is an
    empty one and gives just its end id; null sources are one queue; rows of
    one doc_id are packed as the separate documents they are.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "queued-ids")
    largest = max(end_id, encoder(tokenizer).tokenizer.get_vocab_size() - 1)
    kind = "<u2" if largest < 1 << 16 else "<u4"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    rows.mapInArrow(_queue(tokenizer, end_id, kind), _QUEUED).write.option("compression", "zstd").parquet(path)
    queued = spark.read.schema(_QUEUED).parquet(path)
    # Rows: sources of each written partition.
    sizes = queued.groupBy("part", "source").agg(F.sum("doc_tokens").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("part", "source", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
                          F.sum("size").over(Window.partitionBy("source")).cast("double").alias("rate"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    groups, ends = -(-total // (length * GROUP_SEQUENCES)) or 1, None
    if weights is not None:
        named = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]) if weights else F.create_map(F.lit(""), F.lit(1.0))
        places = places.withColumn("size", F.col("rate")).withColumn("rate", F.coalesce(F.try_element_at(named, "source"), F.lit(1.0)).cast("double"))
        # Sources that run dry at the same time act as one, so their times are rounded up to a grid.
        ends = _group_ends(places.select("source", "size", "rate").distinct(), groups, total)
        places = places.drop("size")
    placed = queued.join(if_small(places), ["part", "source"]).withColumn("place", F.col("place") + F.col("before")).drop("part", "before")
    slices = placed.mapInArrow(_cut(groups, ends, int(kind[-1])), _SLICES)
    return slices.groupBy("batch").applyInArrow(_fill(length, 2 * GROUP_SEQUENCES, kind), PIECES)


def _group_ends(sources: DataFrame, groups: int, total: int) -> np.ndarray:
    """When the schedule has served 1, 2, ... ``groups`` equal parts of all ids.

    Up to time t a source of size n and rate r has sent min(n, r t) ids. The
    sum over sources bends where a queue runs dry; those bends are read from
    at most 1000 quantiles of the sources' own times.
    """
    dry = sources.withColumn("dry", F.col("size") / F.col("rate"))
    at = sorted({0.0, *(dry.agg(F.percentile_approx("dry", [i / 1000 for i in range(1001)], 10000)).first()[0] or [1.0])})
    sent = dry.select(*[F.sum(F.least("size", F.col("rate") * t)) for t in at]).first()
    return np.interp(np.arange(1, groups + 1) * total / groups, np.array(sent, float), np.array(at))
