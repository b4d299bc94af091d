"""Repeated phrases against a plain search of every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm.runs import periodic_runs, repeated_phrases, run_report


def _plain_runs(words: list, least: int = 24) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(least, 3 * period):
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def _with_phrase(pick: random.Random, n: int, kinds: int) -> list[int]:
    words = [pick.randrange(kinds) for _ in range(n)]
    at = pick.randrange(n)
    period = 1 + (n - at) // pick.randint(3, 9)
    return words[:at] + [words[at + i % period] for i in range(n - at)]


@pytest.mark.parametrize("least", [24, 40, 6, 1])
def test_runs_of_all_periods(least):
    pick = random.Random(least)
    for _ in range(60):
        texts = [_with_phrase(pick, pick.choice([1, 5, 30, 120, 300]), pick.choice([1, 2, 3, 50]))
                 for _ in range(pick.randint(1, 4))]
        offsets = np.cumsum([0, *map(len, texts)])
        found = periodic_runs(np.array(sum(texts, []), np.uint64), offsets, least).tolist()
        assert found == [[i, *run] for i, text in enumerate(texts) for run in _plain_runs(text, least)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=20), st.integers(1, 12), st.lists(st.integers(0, 2), max_size=20))
def test_runs_of_few_kinds_of_words(phrase, times, rest):
    words = phrase * times + rest
    found = periodic_runs(np.array(words, np.uint64), np.array([0, len(words)]))
    assert [tuple(r[1:]) for r in found.tolist()] == _plain_runs(words)


def test_report_matches_plain_search(documents):
    pick = random.Random(7)
    # Made-up texts: null, blank, one word over and over, several runs in one text, and a long one.
    texts = [None, "", " \n\t", "no " * 40, "a b " * 20 + "é " * 30, "x\n" * 23, "x " * 24]
    texts += [" ".join(f"w{w}" for w in _with_phrase(pick, pick.randint(1, 400), 40)) for _ in range(20)]
    texts += [" ".join(f"w{w}" for w in _with_phrase(pick, 20_000, 400))]
    docs = documents([(i, t, None, None) for i, t in enumerate(texts)] + [(3, texts[3], "en", "copy")])
    rows = run_report(docs.withColumn("runs", docs["lang"])).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = _plain_runs(words) if len(words) < 1000 else None
        if runs is None:  # the plain search would take long
            assert row.n_runs >= 1 and 3 * row.period <= row.length
            continue
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(left).hexdigest()


def test_no_documents(documents):
    assert repeated_phrases(documents([])).collect() == []
