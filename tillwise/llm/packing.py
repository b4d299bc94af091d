"""Pack documents into sequences of bounded length by best fit, in bulk.

Which gap a document gets depends only on lengths, and there are no more lengths
than a sequence has places.  So each round matches whole classes: all documents
of one length, the longest first, go to the smallest gaps that hold them, as many
to a gap as fit; then the gaps are updated and the next length follows.  A round
says which ranks go where; documents are ranked within their length and find
their places by rank, in Spark.  The result is that of best-fit decreasing, one
document at a time.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import hash_bits, ranked, stored
from tillwise.llm.tokens import encoded


def best_fit_rounds(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` documents of each length, as (length, rank, n, sequence, per, offset).

    The ``n`` documents of ``length`` from ``rank`` on fill sequences from
    ``sequence`` on, ``per`` in each, side by side from ``offset``.
    """
    gaps: list[int] = []  # sizes that some sequence has left, ascending
    holders: dict[int, list[tuple[int, int]]] = {}  # size: (first sequence, how many)
    opened = 0

    def leave(size: int, first: int, many: int) -> None:
        if size and many:
            if size not in holders:
                insort(gaps, size)
            holders.setdefault(size, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                many = -(-left // (capacity // length))
                leave(capacity, opened, many)
                opened += many
                continue
            gap = gaps[at]
            first, many = holders[gap].pop()
            if not holders[gap]:
                del holders[gap], gaps[at]
            per = gap // length
            full, rest = divmod(min(left, many * per), per)
            if full:
                yield length, rank, full * per, first, per, capacity - gap
                leave(gap - per * length, first, full)
            if rest:
                yield length, rank + full * per, rest, first + full, rest, capacity - gap
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), many - full - bool(rest))
            rank, left = rank + full * per + rest, left - full * per - rest


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", tie_cols: tuple[str, ...] = ("doc_id", "piece")
         ) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a stored table), none longer than ``capacity``.

    ``tie_cols`` tell pieces of one length apart, so that a rerun gives the same
    places; rows equal in them are alike and take places side by side.  A piece
    of length null or 0 needs no place and gets nulls.
    """
    spark = pieces.sparkSession
    sized = pieces.where(F.col(length_col) > 0).withColumn("_key", F.xxhash64(length_col, *tie_cols))
    by_length = {r[0]: r[1] for r in sized.groupBy(length_col).count().collect()}  # at most ``capacity`` rows
    places = spark.createDataFrame(list(best_fit_rounds(by_length, capacity)) or [(0,) * 6],
                                   f"{length_col} long, _first long, _n long, _sequence long, _per long, _offset long")
    bits = hash_bits(sum(by_length.values()))
    inside = F.shiftright("_key", 64 - bits) if bits else F.lit(0)
    nth = F.col("_rank") - F.col("_first")
    found = (ranked(sized, [length_col], inside, ["_key", *tie_cols], "_rank")
             # A few rows for each length: bounded by the capacity, not by the corpus.
             .join(F.broadcast(places), length_col).where((nth >= 0) & (nth < F.col("_n")))
             .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_per")))
             .withColumn("offset", F.col("_offset") + nth % F.col("_per") * F.col(length_col)))
    unplaced = pieces.where(F.coalesce(length_col, F.lit(0)) <= 0).withColumns(
        {"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    return found.select(*pieces.columns, "sequence_id", "offset").unionByName(unplaced)


def token_pieces(docs: DataFrame, capacity: int, tokenizer_file: str, end_id: int) -> DataFrame:
    """Each document's token ids, ``end_id`` last, in pieces of at most ``capacity``.

    Columns: doc_id, piece (from 0), start, length, ids_crc32.  A null text
    counts as empty and gives one piece that holds the end id.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, begins in encoded(batches, tokenizer_file, end_id):
            out: list[tuple[int, int, int, int, int]] = []
            for row, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
                out += [(row, n, at - a, min(capacity, b - at), zlib.crc32(ids[at:min(b, at + capacity)]))
                        for n, at in enumerate(range(a, b, capacity))]
            row, *columns = map(list, zip(*out))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), pa.array(columns[0], pa.int32()),
                 *[pa.array(c, pa.int64()) for c in columns[1:]]], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` and pack them into as few sequences of ``capacity`` tokens as best fit finds.

    Only documents longer than a sequence are cut.  Rows that share an id are
    packed each for itself.
    """
    return pack(stored(token_pieces(docs, capacity, tokenizer_file, end_id), "token_pieces"), capacity)
