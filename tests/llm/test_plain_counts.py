"""Counts, targets and sizes against plain versions of the same rules."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tillwise.llm import mixing, quality, sharding


def _plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if seen[run] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_text_counts(documents):
    pick = random.Random(8)
    texts = [None, "", " \n \n", "a", "a b c d e a b c d e", "\u00e9t\u00e9 \u00a0 x\u2003y # 5% <b>\n\n# 5% <b>\nx\rx\n# 5% <b> ", "one\n" * 30]
    texts += ["".join(pick.choice("ab#\u4e2d") + pick.choice([" ", "\n", "\t", "\x0b", ""]) for _ in range(pick.randint(1, 120)))
              for _ in range(60)]
    docs = documents([(i, t, None, None) for i, t in enumerate(texts)])
    width = quality.fit(docs.limit(0).selectExpr("doc_id", "text", "1 as quality")).weights.shape
    model = quality.LineModel(np.zeros(width), np.zeros((2, 2)))
    for r in quality.judge(docs, model).collect():
        want = _plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def _plain_targets(sizes: dict, weights=(1, 2, 3), times=3) -> dict:
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: dict = {}
    while True:
        left, rest = sum(sizes.values()) - sum(full.values()), [s for s in sizes if s not in full]
        share = {s: Fraction(left * weight[s], sum(weight[r] for r in rest)) for s in rest}
        over = {s: times * sizes[s] for s in rest if share[s] > times * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize("words", [{"a": 5, "b": 400, "c": 20, "d": 90, None: 3}, {"a": 7}, {"a": 10, "b": 10, "c": 10}])
def test_source_targets(documents, words):
    rows = mixing.mix_report(documents([(i, "w " * n, None, s) for i, (s, n) in enumerate(words.items())])).collect()
    want = _plain_targets(words)
    names = list(words)
    assert {names[r.doc_id]: r.target for r in rows} == {s: pytest.approx(float(t)) for s, t in want.items()}
    assert all(r.size == r.source_size == words[names[r.doc_id]] and 0 <= r.taken <= 3 * r.size for r in rows)


def test_shards_hold_every_row_once(documents):
    texts = [None, "", "same", "same", "\u00e9\u4e2d", *(f"text {i}" for i in range(40))]
    rows = sharding.shard_report(documents([(i, t, None, None) for i, t in enumerate(texts)]), 7).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in counts.items() for i in range(n)}
