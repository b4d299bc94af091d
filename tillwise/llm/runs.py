"""Find stretches of text that repeat a phrase over and over, and cut each to its first copy.

A run is a stretch of words that repeats with some period at least three times.
A block of b words that lies in a run with a period of b to 2b words comes again
one period later, so it is enough to look for each block in the two blocks after
it.  A number-theoretic transform gives the sum of squared differences of the
block and every window there; the sum is zero where they are equal.  Block sizes
double from scale to scale, so all periods are covered.  The distance of two equal
places is the period, with which the run is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text_arrays import SubstringHashes, chunks, words

LEAST_WORDS = 24
#: Full periods that a run must hold.
LEAST_PERIODS = 3

#: A prime 15 * 2**27 + 1, so transforms of up to 2**27 places exist; 31 is a primitive root.
_PRIME, _ROOT = 15 * (1 << 27) + 1, 31
_P = np.uint64(_PRIME)
#: Places that are transformed or compared at once.
_AT_ONCE = 1 << 15

_RUNS = "array<struct<start:long,length:long,period:long>>"


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime; NumPy divides by a constant much faster than it takes remainders."""
    x -= x // _P * _P
    return x


class _Transform:
    """Forward and inverse transforms of the columns of a (size, n) array, in bit-reversed order between them."""

    def __init__(self, size: int) -> None:
        self._size = size
        root = pow(_ROOT, (_PRIME - 1) // size, _PRIME)
        power = np.ones(size, np.uint64)
        done = 1
        while done < size:  # powers of the root, doubling
            power[done:2 * done] = power[:done] * np.uint64(pow(root, done, _PRIME)) % _P
            done *= 2
        self._power, self._back = power, power[-np.arange(size)]
        place = np.zeros(1, np.int64)
        while len(place) < size:
            place = np.concatenate([2 * place, 2 * place + 1])
        #: Where the value for the frequency -k stands, for each place of a frequency k.
        self.mirrored = place[-place % size]

    def forward(self, x: np.ndarray) -> np.ndarray:
        half = self._size // 2
        while half:
            pairs = x.reshape(-1, 2, half, x.shape[1])
            low, high = pairs[:, 0], pairs[:, 1]
            apart = (low + _P - high) * self._power[::self._size // (2 * half)][:half, None]
            pairs[:, 0] = _reduced(low + high)
            pairs[:, 1] = _reduced(apart)
            half //= 2
        return x

    def inverse(self, x: np.ndarray) -> np.ndarray:
        """The inverse transform times ``size``."""
        half = 1
        while half < self._size:
            pairs = x.reshape(-1, 2, half, x.shape[1])
            low, high = pairs[:, 0], _reduced(pairs[:, 1] * self._back[::self._size // (2 * half)][:half, None])
            total = _reduced(low + high)
            pairs[:, 1] = _reduced(low + _P - high)
            pairs[:, 0] = total
            half *= 2
        return x


def _equal_places(ids: np.ndarray, size: int, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of every block of ``size`` ids that comes again ``ahead`` to ``ahead + 1`` blocks later.

    ``ids`` are below the prime.  A sum that the prime divides is taken for zero, so
    a few places may differ.
    """
    transform = _Transform(2 * size)
    n = len(ids) // size
    per = max(1, _AT_ONCE // (2 * size))
    whole = np.concatenate([ids[:n * size], np.zeros((ahead + 2) * size, np.uint64)])
    squares = np.concatenate([[np.uint64(0)], np.cumsum(_reduced(whole * whole))])
    scale = np.uint64(2 * pow(2 * size, -1, _PRIME) % _PRIME)
    starts, distances = [], []
    for first in range(0, n, per):
        many = min(per, n - first)
        blocks = np.zeros((2 * size, many + ahead + 1), np.uint64)
        blocks[:size] = whole[first * size:(first + many + ahead + 1) * size].reshape(-1, size).T
        blocks = transform.forward(blocks)
        near, far = blocks[:, ahead:ahead + many], blocks[:, ahead + 1:ahead + 1 + many]
        # Moving a block by half the size turns the sign of every odd frequency; those stand in the second half.
        window = np.concatenate([near[:size] + far[:size], near[size:] + _P - far[size:]])
        products = transform.inverse(_reduced(blocks[transform.mirrored, :many] * _reduced(window)))[:size + 1]
        at = (first + np.arange(many)) * size
        place = at + ahead * size + np.arange(size + 1)[:, None]
        sums = (squares[at + size] - squares[at]) + (squares[place + size] - squares[place])
        distance, block = np.nonzero(_reduced(sums + _P - _reduced(products * scale)) == 0)
        starts.append(at[block])
        distances.append(distance + ahead * size)
    return np.concatenate(starts), np.concatenate(distances)


def _agree(ids: np.ndarray, at: np.ndarray, distance: np.ndarray, many: int, step: int) -> np.ndarray:
    """How many of ``many`` ids from each ``at``, going by ``step``, equal those ``distance`` further on."""
    found = np.zeros(len(at), np.int64)
    per = max(1, 8 * _AT_ONCE // many)
    for i in range(0, len(at), per):
        place = at[i:i + per, None] + step * np.arange(many)
        same = ids[np.clip(place, 0, len(ids) - 1)] == ids[np.clip(place + distance[i:i + per, None], 0, len(ids) - 1)]
        found[i:i + per] = np.where(same.all(axis=1), many, same.argmin(axis=1))
    return found


def periodic_runs(ids: np.ndarray, offsets: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """(text, start, length, period) of all runs in the texts that ``offsets`` cut ``ids`` into, in this order.

    ``ids`` are whole numbers from 0, equal for equal words.  A run has its smallest
    period, holds at least three periods and ``least`` words, and can't be extended.
    """
    sizes = np.diff(offsets)
    longest = int(sizes.max(initial=0))
    runs = np.empty((0, 4), np.int64)
    size = 1 << max(0, (least // LEAST_PERIODS).bit_length() - 1)
    ahead = 0  # the smallest blocks also cover all shorter periods
    while longest >= max(least, LEAST_PERIODS * (ahead * size + 1)):
        texts = np.flatnonzero(sizes >= max(least, LEAST_PERIODS * (ahead * size + 1)))
        # Texts end to end, with an id of its own before and after each, so that no run crosses.
        begins = np.cumsum(np.append(1, sizes[texts] + 1))
        line = np.arange(begins[-1] + size, dtype=np.uint64) + np.uint64(int(ids.max()) + 1)
        from_text = np.repeat(offsets[texts] - begins[:-1], sizes[texts])
        place = np.arange(len(from_text)) + np.repeat(np.arange(len(texts)) + 1, sizes[texts])
        line[place] = ids[place + from_text]

        at, period = _equal_places(line, size, ahead)
        # What lies in a known run with a period of a block or less has a multiple of that period, and the same run.
        known = runs[np.isin(runs[:, 0], texts)]
        ends = np.zeros(len(line) + 1, np.int64)
        start = begins[np.searchsorted(texts, known[:, 0])] + known[:, 1]
        np.maximum.at(ends, start, start + known[:, 2])
        new = (period > 0) & (at + size + period > np.maximum.accumulate(ends)[at])
        at, period = at[new], period[new]
        same = _agree(line, at, period, size, 1) == size
        order = np.lexsort([at[same], period[same]])
        at, period = at[same][order], period[same][order]
        # Blocks side by side with one period are in one run, which ends within a block on both sides.
        joined = (np.diff(period, prepend=-1) == 0) & (np.diff(at, prepend=-1) == size)
        first, last = np.flatnonzero(~joined), np.flatnonzero(~np.append(joined[1:], False)[:len(joined)])
        at, end, period = at[first], at[last] + size, period[first]
        start = at - _agree(line, at - 1, period, size, -1)
        length = end + _agree(line, end, period, size, 1) - start + period
        enough = length >= np.maximum(least, LEAST_PERIODS * period)
        text = np.searchsorted(begins, start[enough], "right") - 1
        found = np.stack([texts[text], start[enough] - begins[text], length[enough], period[enough]], axis=1)
        runs = np.concatenate([runs, found])
        # Multiples of a period give the same run again.
        runs = runs[np.lexsort(runs.T[[3, 2, 1, 0]])]
        runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[:len(runs)]]
        size, ahead = (size, 1) if ahead == 0 else (2 * size, 1)
    return runs


def repeated_phrases(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text"
                     ) -> DataFrame:
    """Per row of ``docs``: its id, ``runs`` (start, length and period in words) and ``collapsed``.

    ``collapsed`` is the text with one space between words, without the words that
    any run holds after its first period.  Words are separated by ASCII white space
    and told apart by 64-bit hashes.  A null or blank text has no runs and an empty
    ``collapsed``; texts of any length are searched whole; repeated rows each get
    the same result; an empty table gives none; other columns are left out.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch, "text"):
                starts, ends = words(data, offsets)
                _, ids = np.unique(SubstringHashes(data).of(starts, ends), return_inverse=True)
                bounds = np.searchsorted(starts, offsets)
                runs = periodic_runs(ids.astype(np.uint64), bounds, least)
                text, start, length, period = runs.T
                raw = data.tobytes()
                whole = [b" ".join(raw[a:b].split()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                # Words that some run drops: more runs begin than end before them.
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, bounds[text] + start + period, 1)
                np.add.at(change, bounds[text] + start + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                for row in np.unique(text).tolist():
                    a, b = bounds[row], bounds[row + 1]
                    some = whole[row].split()
                    whole[row] = b" ".join([some[i] for i in np.flatnonzero(kept[a:b]).tolist()])
                found = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)],
                                                   ["start", "length", "period"])
                per_row = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(per_row), found),
                     pa.array(whole, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"id {kind}, runs {_RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the most periods, and checksums of all runs and of the
    collapsed text.

    Of runs with equally many periods, the first counts, then that with the smaller
    period.  A document without runs has nulls there.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("fewest"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return repeated_phrases(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        F.col("best.length").alias("length"), F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
