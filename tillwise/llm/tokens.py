"""Token ids of whole texts, and files of them that can be read selectively.

Encoding a word costs far more than looking it up, and words repeat.  Texts are
cut at places where the tokenizer always starts a new token (before white space,
after a line break, between a letter and a full stop or comma), each distinct
piece is encoded once per worker, and its ids are copied to every place it is
used.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.text_arrays import SubstringHashes, chunks
from tillwise.session import work_path

#: Distinct pieces that a worker remembers (about 40 bytes each) before it starts afresh.
KNOWN_PIECES = 1_200_000

_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
#: First bytes of characters that are never white space.
_SOLID = _VISIBLE.copy()
_SOLID[0xC3:] = True
_SOLID[[0xE1, 0xE2, 0xE3]] = False
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord("."), ord(",")]] = True


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 text where a token always begins, whatever stands around them.

    This holds for tokenizers that split text into runs of letters, digits or
    other signs, each with at most one space before it.
    """
    starts = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before, here, after = data[:-2], data[1:-1], data[2:]
        starts[1:-2] = (here == 0x20) & (_VISIBLE[before] | _SOLID[after])
        starts[1:-2] |= (here == 0x0A) & _VISIBLE[before]
        starts[2:-1] |= _VISIBLE[before] & (here == 0x0A) & _SOLID[after]
        starts[1:-2] |= _LETTER[before] & _STOP[here]
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class PieceEncoder:
    """Encodes texts piece by piece with a tokenizer file, remembering the pieces it has seen.

    Pieces are told apart by 64-bit hashes.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._first, self._count = np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids, self._used = np.empty(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Add pieces that aren't known yet; ``keys`` ascend."""
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        total = int(count.sum())
        while self._used + total > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        self._ids[self._used:self._used + total] = np.fromiter((i for ids in encoded for i in ids), np.uint32, total)
        at = np.searchsorted(self._keys, keys)
        self._first = np.insert(self._first, at, self._used + np.cumsum(count) - count)
        self._count = np.insert(self._count, at, count)
        self._keys = np.insert(self._keys, at, keys)
        self._used += total

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin."""
        starts = piece_starts(data, offsets) if len(data) else np.empty(0, np.int64)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        keys, sample, place = np.unique(SubstringHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            self._learn(keys[new], [raw[a:b].decode() for a, b in
                                    zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
            at = np.searchsorted(self._keys, keys)
        first, count = self._first[at][place], self._count[at][place]
        begins = np.concatenate([[0], np.cumsum(count)])
        ids = self._ids[np.repeat(first - begins[:-1], count) + np.arange(begins[-1])]
        return ids, begins[np.searchsorted(starts, offsets)]


#: A worker keeps its encoders from task to task.
_encoders: dict[str, PieceEncoder] = {}


def encoded(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Per chunk of rows: the rows, the ids of their texts with ``end_id`` after each, and each text's first place."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    encoder = _encoders[tokenizer_file]
    for batch in batches:
        for rows, data, offsets in chunks(batch):
            ids, begins = encoder.encode(data, offsets)
            begins = begins + np.arange(len(begins))
            whole = np.full(begins[-1], end_id, np.uint32)
            inside = np.ones(len(whole), bool)
            inside[begins[1:] - 1] = False
            whole[inside] = ids
            yield rows, whole, begins


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Write the token ids of ``docs`` as Parquet files in ascending order of id.

    Each row holds ``shard`` (files in order), the document's id, ``start`` (ids
    before it in its shard), ``n_tokens`` and ``ids``, with ``end_id`` last.  Ids
    are dictionary-encoded, positions delta-encoded; small pages with a page
    index let a reader fetch a range of documents, or the counts alone.  A null
    text counts as empty and gives the end id only; rows that share an id keep
    a place each; null ids come first; other columns are left out.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for rows, ids, begins in encoded(batches, tokenizer_file, end_id):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(rows.num_rows, shard, np.int32)), rows.column(0), pa.array(before + begins[:-1]),
                pa.array(np.diff(begins)),
                pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids.view(np.int32)))],
                ["shard", "id", "start", "n_tokens", "ids"])
            before += int(begins[-1])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    (texts.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, f"shard int, id {kind}, start long, n_tokens long, ids array<int>")
     .withColumnRenamed("id", id_col)
     .write.option("compression", "zstd").option("parquet.writer.version", "v2")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option(f"parquet.enable.dictionary#{id_col}", "false").option("parquet.enable.dictionary#start", "false")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Files of ``write_token_files`` with ``start`` counted from the first document of all."""
    files = spark.read.parquet(path)
    return _placed(files, files)


def _placed(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` of token files with the ids of earlier shards added to ``start``."""
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # One row for each file.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return rows.join(offsets, "shard").withColumn("start", F.col("start") + F.col("before")).drop("shard", "before")


def token_file_report(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token files, read them back, and return each document's place and checksum."""
    def checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            bounds = lists.offsets.to_numpy()
            ids = lists.values.to_numpy().astype("<u4", copy=False)
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(crcs, pa.int64())],
                                             ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    path = work_path(docs.sparkSession, "token_files", unique=True)
    write_token_files(docs, path, tokenizer_file, end_id)
    files = docs.sparkSession.read.parquet(path)
    kind = files.schema["doc_id"].dataType.simpleString()
    summed = files.select("shard", "doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksums, f"shard int, doc_id {kind}, start long, n_tokens long, ids_crc32 long")
    return _placed(summed, files)
