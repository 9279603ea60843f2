"""A compact store for token ids: bit planes of fixed-size blocks, each compressed by itself.

The store is a Parquet folder, so any file system that Spark reaches can hold
it and a lost task is simply written again. A row is one chunk: the ids of a
run of documents. A chunk is cut into blocks of ``BLOCK`` ids; a block is
transposed, so that all first bits (or bytes) of its ids stand together, then
all second ones, and each such plane is compressed with zstandard. The other
columns are the chunk index: which documents the chunk holds, how long each
is, how many ids stand before it, and where each plane ends.

Documents lie in ascending order of ``doc_id`` (a null id first, rows of one
id in any order). A null text is an empty one, an empty document has only its
end id, and an empty table gives an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.tokens import crc_of_ids, encoder, with_end
from playmart.llm.words import chunks

BLOCK = 1 << 16
CHUNK_SCHEMA = ("part int, chunk int, ids_before long, n_ids long, unit string, doc_ids array<long>, "
                "doc_tokens array<long>, plane_ends array<long>, planes binary")


def to_planes(ids: np.ndarray, unit: str = "bit", block: int = BLOCK) -> tuple[bytes, list[int]]:
    """Compressed planes of all blocks, one after another, and the offset at which each ends."""
    pack, out, ends, total = zstandard.ZstdCompressor(level=1), [], [], 0
    for i in range(0, len(ids), block):
        own = np.ascontiguousarray(ids[i : i + block], "<u4")
        if unit == "bit":
            planes = [np.packbits((own >> np.uint32(b)).astype(np.uint8) & 1) for b in range(32)]
        else:
            planes = list(own.view(np.uint8).reshape(-1, 4).T)
        for plane in planes:
            out.append(pack.compress(plane.tobytes()) if plane.any() else b"")  # an empty plane is all zeros
            total += len(out[-1])
            ends.append(total)
    return b"".join(out), ends


def from_planes(planes: bytes, ends: list[int], n_ids: int, unit: str = "bit", block: int = BLOCK) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack, ids, per = zstandard.ZstdDecompressor(), np.zeros(n_ids, np.uint32), 32 if unit == "bit" else 4
    starts = [0, *ends[:-1]]
    for k, (a, b) in enumerate(zip(starts, ends)):
        if a == b:
            continue
        own = ids[k // per * block : (k // per + 1) * block]
        plane = np.frombuffer(unpack.decompress(planes[a:b]), np.uint8)
        if unit == "bit":
            own |= np.unpackbits(plane, count=len(own)).astype(np.uint32) << np.uint32(k % per)
        else:
            own |= plane.astype(np.uint32) << np.uint32(8 * (k % per))
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, unit: str = "bit") -> None:
    """Encode ``docs`` (doc_id, text) and write their ids, ``end_id`` after each document, to ``path``."""
    if unit not in ("bit", "byte"):
        raise ValueError("unit is 'bit' or 'byte'")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for chunk in chunks(batch):
                ids, counts = with_end(*encoder(tokenizer).encode(chunk["text"]), end_id)
                planes, ends = to_planes(ids, unit)
                row = [part, number, before, len(ids), unit, chunk["doc_id"].to_pylist(), counts.tolist(), ends, planes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                    names=["part", "chunk", "ids_before", "n_ids", "unit", "doc_ids", "doc_tokens", "plane_ends", "planes"])
                number, before = number + 1, before + len(ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), n_tokens, and ``ids``.

    With ``digest`` the last column is ``ids_crc32`` instead, the unsigned
    crc32 of the ids as little-endian unsigned 32-bit integers.
    """
    last = pa.field("ids_crc32", pa.int64()) if digest else pa.field("ids", pa.list_(pa.int64()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                r = {name: batch[name][i].as_py() for name in batch.schema.names}
                ids = from_planes(r["planes"], r["plane_ends"], r["n_ids"], r["unit"])
                own = np.split(ids, np.cumsum(r["doc_tokens"])[:-1])
                n = np.asarray(r["doc_tokens"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["part"]] * len(n), pa.int32()), pa.array(r["doc_ids"], pa.int64()), pa.array(r["ids_before"] + np.cumsum(n) - n), pa.array(n),
                     pa.array([crc_of_ids(x) if digest else x.tolist() for x in own], last.type)],
                    names=["part", "doc_id", "start", "n_tokens", last.name])

    stored = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # One row for each written partition: small enough for one window and for every task.
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    docs = stored.mapInArrow(decode, f"part int, doc_id long, start long, n_tokens long, {last.name} {'long' if digest else 'array<long>'}")
    return docs.join(F.broadcast(sizes.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", last.name)
