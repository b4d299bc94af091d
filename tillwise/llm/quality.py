"""Judge texts by counting rules and by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line by its make-up and each
pair of neighbouring lines by their labels; Viterbi decoding finds the best
labels for the whole text.  A text is kept if enough of its words stand in
content lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text_arrays import SubstringHashes, chunks, mixed, per_text, repeated, words

#: Labelled documents that the field is fitted on, at most.
FITTED_DOCUMENTS = 4000
#: Longer texts are fitted in stretches of so many lines.
FITTED_LINES = 32
CONTENT_SHARE = 0.5
#: Weight of good documents in fitting, of 1.
GOOD_WEIGHT = 0.9
WINDOW = 5


def _marked(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_SYMBOL = _marked("#*$%&|<>")
_DIGIT = _marked("0123456789")
_CAPITAL = _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_STOP = _marked(".!?:;,")
_LOUD = _marked("!?")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # first byte of a character


@dataclass(frozen=True)
class LineModel:
    """Scores for content over boilerplate: by feature, and by the two labels of neighbours."""

    weights: np.ndarray
    changes: np.ndarray  # [label before, label], 1 for content


def _measures(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts per text; then features, words and text of every line that has a word."""
    starts, ends = words(data, offsets)
    hashes = SubstringHashes(data)
    total = lambda mask, bounds: np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])
    text_of_word = np.repeat(np.arange(len(offsets) - 1), per_text(starts, offsets))

    in_repeat = np.zeros(len(starts), bool)
    if len(starts) >= WINDOW:
        word = hashes.of(starts, ends)
        n = len(starts) - WINDOW + 1
        window = text_of_word[:n].astype(np.uint64)
        for i in range(WINDOW):
            window = mixed(window + word[i:i + n])
        whole = np.flatnonzero(text_of_word[:n] == text_of_word[WINDOW - 1:])
        twice = whole[repeated(window[whole])[0]]
        for i in range(WINDOW):
            in_repeat[twice + i] = True

    breaks = np.flatnonzero(data == 0x0A)
    bounds = np.union1d(offsets, breaks + 1)
    bounds = bounds[bounds <= len(data)]
    n_words = per_text(starts, bounds)
    filled = n_words > 0
    first, last = bounds[:-1][filled], bounds[1:][filled]
    n_words = n_words[filled]
    text_of_line = np.searchsorted(offsets, first, "right") - 1
    end = last - (data[last - 1] == 0x0A)  # without the line break
    later = repeated(mixed(hashes.of(first, end) + text_of_line.astype(np.uint64)))[1]
    counts = {
        "n_words": per_text(starts, offsets),
        "word_chars": total(_CHARACTER[data] & (data > 0x20) | (data < 0x09) | (data > 0x0D) & (data < 0x20), offsets),
        "n_symbols": total(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(text_of_line[later], minlength=len(offsets) - 1),
        "n_repeat_words": np.bincount(text_of_word[in_repeat], minlength=len(offsets) - 1),
    }
    share = lambda mask: total(mask, bounds)[filled] / np.maximum(end - first, 1)
    repeats = np.diff(np.searchsorted(np.flatnonzero(in_repeat), np.append(np.searchsorted(starts, first), len(starts))))
    features = np.column_stack([
        np.ones(len(first)), np.log1p(n_words) / 5, (end - first) / n_words / 10, 5 * share(_SYMBOL[data]),
        5 * share(_DIGIT[data]), 2 * share(_CAPITAL[data]), 5 * share(_STOP[data]), 10 * share(_LOUD[data]),
        repeats / n_words, later, _STOP[data[end - 1]]])
    return counts, features, n_words, text_of_line


def fit(labelled: DataFrame, documents: int = FITTED_DOCUMENTS) -> LineModel:
    """Fit the field on ``labelled`` (doc_id, text, quality): lines take the label of their document.

    At most ``documents`` rows are used, those with the smallest hashes.
    """
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                _, lines, _, text = _measures(data, offsets)
                at = np.searchsorted(text, np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([lines[a:b].ravel() for a, b in zip(at[:-1], at[1:])],
                                              pa.list_(pa.float64()))], ["quality", "lines"])

    found = labelled.select("quality", "text").mapInArrow(features, "quality int, lines array<double>").collect()
    width = _measures(np.frombuffer(b"a", np.uint8), np.array([0, 1]))[1].shape[1]
    stretches = [(r["quality"], lines[i:i + FITTED_LINES]) for r in sorted(found, key=lambda r: (r["quality"], r["lines"]))
                 for lines in [np.reshape(r["lines"], (-1, width))] for i in range(0, len(lines), FITTED_LINES)]
    if len({quality for quality, _ in stretches}) < 2:
        return LineModel(np.eye(width)[0], np.zeros((2, 2)))  # nothing to tell apart: all lines are content
    x = np.zeros((len(stretches), FITTED_LINES, width))
    there = np.zeros((len(stretches), FITTED_LINES), bool)
    for i, (_, lines) in enumerate(stretches):
        x[i, :len(lines)], there[i, :len(lines)] = lines, True
    label = np.array([quality for quality, _ in stretches])
    # However many documents have a label.  Losing good text is worse than keeping some that is bad.
    weight = np.where(label == 1, GOOD_WEIGHT / (label == 1).sum(), (1 - GOOD_WEIGHT) / (label == 0).sum())
    return _fitted(x, there, label, weight)


def _fitted(x: np.ndarray, there: np.ndarray, label: np.ndarray, weight: np.ndarray, steps: int = 200) -> LineModel:
    """Maximum likelihood with Adam steps; expectations come from the forward-backward pass."""
    n, length, width = x.shape
    parameters = np.zeros(width + 4)
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    pairs = there[:, 1:]
    for step in range(1, steps + 1):
        changes = parameters[width:].reshape(2, 2)
        own = np.zeros((n, length, 2))
        own[:, :, 1] = x @ parameters[:width]
        ahead, behind = own.copy(), np.zeros((n, length, 2))
        for t in range(1, length):
            reached = np.logaddexp(ahead[:, t - 1, :1] + changes[0], ahead[:, t - 1, 1:] + changes[1])
            ahead[:, t] = np.where(there[:, t, None], own[:, t] + reached, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            onwards = own[:, t + 1] + behind[:, t + 1]
            reached = np.logaddexp(onwards[:, :1] + changes[:, 0], onwards[:, 1:] + changes[:, 1])
            behind[:, t] = np.where(there[:, t + 1, None], reached, 0)
        all_paths = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - all_paths[:, None]) * there
        gradient = np.zeros_like(parameters)
        gradient[:width] = np.einsum("ntw,nt,n->w", x, label[:, None] * there - content, weight)
        for a in (0, 1):
            for b in (0, 1):
                expected = np.exp(ahead[:, :-1, a] + changes[a, b] + own[:, 1:, b] + behind[:, 1:, b] - all_paths[:, None])
                seen = (label == a) & (a == b)
                gradient[width + 2 * a + b] = (weight[:, None] * pairs * (seen[:, None] - expected)).sum()
        gradient -= 1e-3 * parameters
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        parameters += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(parameters[:width], parameters[width:].reshape(2, 2))


def viterbi(gains: list[float], changes: list[list[float]]) -> list[bool]:
    """The best labels (True: content) for lines with these scores for content over boilerplate."""
    (bb, bc), (cb, cc) = changes
    came: list[tuple[bool, bool]] = []
    boiler, content = 0.0, gains[0]
    for gain in gains[1:]:
        to_boiler, to_content = content + cb > boiler + bb, content + cc >= boiler + bc
        came.append((to_boiler, to_content))
        boiler, content = (content + cb if to_boiler else boiler + bb,
                           (content + cc if to_content else boiler + bc) + gain)
    labels = [content >= boiler]
    for before in reversed(came):
        labels.append(before[labels[-1]])
    return labels[::-1]


def judge(docs: DataFrame, model: LineModel, content_share: float = CONTENT_SHARE) -> DataFrame:
    """Per document: counts, the share of words in content lines, and whether it is kept.

    A text fails the counting rules if it has under 10 words, or if over 20% of
    its words stand in 5-word runs that it repeats.  A null text counts as empty
    and fails.  Every row is judged for itself; other columns are left out.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    changes = model.changes.tolist()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                counts, features, n_words, text = _measures(data, offsets)
                gains = (features @ model.weights).tolist()
                at = np.searchsorted(text, np.arange(rows.num_rows + 1)).tolist()
                content = np.zeros(len(gains), bool)
                for a, b in zip(at[:-1], at[1:]):
                    if a < b:
                        content[a:b] = viterbi(gains[a:b], changes)
                words_kept = np.bincount(text[content], n_words[content], minlength=rows.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *[pa.array(counts[c].astype(np.int64)) for c in names],
                     pa.array(words_kept / np.maximum(counts["n_words"], 1))], ["doc_id", *names, "content_share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, {', '.join(f'{c} long' for c in names)}, content_share double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= content_share))


def quality_report(docs: DataFrame, labels: DataFrame, documents: int = FITTED_DOCUMENTS) -> DataFrame:
    """Fit on the documents that ``labels`` (doc_id, quality) covers, and judge all documents."""
    chosen = (labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    # No more rows than ``documents``.
    return judge(docs, fit(docs.join(F.broadcast(chosen), "doc_id")))
