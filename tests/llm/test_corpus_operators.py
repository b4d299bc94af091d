"""Corpus operators against plain versions on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from tillwise.llm import (
    language,
    lines,
    mixing,
    neighbours,
    packing,
    quality,
    secrets,
    sharding,
    simhash,
    tokens,
)
from tillwise.llm.graphs import connected_components

WORDS = "river stone garden window Été naïve 12 3.5 well-known it's über, end. x=1".split()


def _texts(n: int, seed: int = 1) -> list[str | None]:
    pick = random.Random(seed)
    some = ["".join(pick.choice(WORDS) + pick.choice([" ", " ", "  ", "\n", ", "]) for _ in range(pick.randint(1, 60)))
            for _ in range(n)]
    return [None, "", " \n ", some[0], some[0], " ".join(WORDS * 900), *some]


@pytest.fixture
def odd(documents):
    texts = _texts(40)
    return documents([(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}")
                      for i, t in enumerate(texts)]), texts


def test_trigram_queries_are_mandatory():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert secrets.trigram_query("[0-9a-f]{24,}") is None
    assert secrets.trigram_query("(abcd|xyz)?") is None


def test_secrets_match_plain_search(spark, documents):
    # Invented credentials.
    texts = [None, "", "é password = 'abc123' token: x secret: token: abcdefgh", "AKIA" + "B7" * 9 + " " + "0af3" * 8,
             "API_KEY=zzzzzzz" * 3, "AKIAshort deadbeef"]
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans]
             for r in secrets.find_secrets(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), rule.kind, m.end()) for rule in secrets.BASE_RULES
                for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.min_length]
        assert found[i] == sorted(want)


def test_secret_counts_and_checksums(documents):
    # Invented credentials.
    texts = [None, "", "é token = 'abc123' " + "AKIA" + "B7" * 9 + " " + "0af3" * 8, "secret: 1234567 passwd=" + "ab12" * 7]
    for row in secrets.secret_report(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect():
        found = [(m.start(), n, f"{rule.kind}:{m.start()}:{m.end()}") for n, rule in enumerate(secrets.BASE_RULES)
                 for m in re.finditer(rule.pattern, texts[row.doc_id] or "", re.ASCII) if len(m[rule.group]) >= rule.min_length]
        kinds = [n for _, n, _ in found]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, range(3)))
        assert row.base_sha256 == hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()


def test_fingerprints_match_plain_simhash(odd):
    docs, texts = odd
    for row in simhash.near_duplicate_report(docs).collect():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{bits:016x}"


def test_packed_pieces_hold_the_tokens_in_order(odd):
    from tokenizers import Tokenizer
    docs, texts = odd
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, found = Tokenizer.from_file(path), {}
    for row in packing.pack_documents(docs, path, 256).collect():
        found.setdefault(row.doc_id, []).append((row.piece, row.start, row.length, row.ids_crc32))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert sorted(found[i]) == [(n, at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes()))
                                    for n, at in enumerate(range(0, len(ids), 256))]


def test_token_files_round_trip(spark, odd):
    from tokenizers import Tokenizer
    docs, texts = odd
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, at = Tokenizer.from_file(path), 0
    for row in tokens.token_file_report(docs, path).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_packing_fills_sequences_without_gaps(spark, odd):
    docs, _ = odd
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 256).collect()
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 256 and {r.doc_id for r in rows} == set(range(46))
    assert len(ends) <= 1 + 1.1 * sum(ends.values()) / 256


def test_near_duplicates_lose_no_link(spark):
    pick = random.Random(4)
    centres = [pick.getrandbits(64) for _ in range(60)]
    prints = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for c in centres for _ in range(12)}
    values = np.array(sorted(prints), np.uint64)
    root = np.arange(len(values))
    simhash._merge(root, *np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    for most in (10_000, 5):  # by comparison, and through shared neighbours
        links = simhash.fingerprint_links(table, 2, leaf_size=32, most_compared=most)
        found = {r.node: r.root for r in connected_components(links).collect()}
        names = [found.get(int(v), int(v)) for v in values.view(np.int64)]
        assert len(set(zip(root.tolist(), names))) == len(set(root.tolist())) == len(set(names))


def test_texts_without_words_are_one_component(spark, odd):
    rows = {r.doc_id: r for r in simhash.near_duplicate_report(odd[0]).collect()}
    assert {rows[i].component_id for i in (0, 1, 2)} == {0} and rows[1].fingerprint == "0" * 16
    assert rows[4].component_id == rows[3].component_id == 3


def test_edit_distance_and_repeated_lines(spark, documents, monkeypatch):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    pick = random.Random(2)
    base = ["".join(pick.choice("abcde é") for _ in range(pick.randint(18, 50))) for _ in range(6)]
    texts = ["\n".join((lambda s, i: s[:i] + pick.choice(["", "x", "yz"]) + s[i + pick.randint(0, 2):])(
        pick.choice(base), pick.randint(0, 17)) for _ in range(pick.randint(1, 4))) for _ in range(50)] + [None, "", "\n"]
    seen, want = [], []
    for text in texts:
        want.append([])
        for n, line in enumerate((text or "").split("\n")):
            if line.strip():
                near = [distance(line, s) for s in seen if line == s or min(len(line), len(s)) >= 20]
                assert all(lines.within_edits(line, s, 2) == (distance(line, s) <= 2) for s in seen[:5])
                want[-1] += [n] if near and min(near) <= 2 else []
                seen.append(line)
    for together in (2048, 16, 2):
        monkeypatch.setattr(lines, "MOST_TOGETHER", together)
        found = lines.repeated_lines(documents([(i, t, None, None) for i, t in enumerate(texts)]))
        assert [r.repeated for r in found.orderBy("doc_id").collect()] == want


def test_character_counts_rule_out_no_near_line():
    pick = random.Random(5)
    base = ["".join(pick.choice("abcde é") for _ in range(300)) for _ in range(3)]
    texts = list(dict.fromkeys((lambda s, i: s[:i] + pick.choice(["", "x", "yz"]) + s[i + pick.randint(0, 2):])(
        pick.choice(base), pick.randrange(300)) for _ in range(700)))
    want = [any(lines.within_edits(t, s, 2) for s in texts[:i]) for i, t in enumerate(texts)]
    assert lines.near_an_earlier(texts, 2).tolist() == want and 0 < sum(want) < len(want)


def test_many_lines_of_one_form(spark, documents, monkeypatch):
    # Made-up lines that share all but a number; one in ten is an earlier one with a digit changed.
    monkeypatch.setattr(lines, "MOST_TOGETHER", 64)
    pick = random.Random(6)
    numbers = [f"{pick.randrange(10 ** 14):014}" for _ in range(4000)]
    for i in range(10, 4000, 10):
        numbers[i] = numbers[i - 9][:5] + "x" + numbers[i - 9][6:]
    docs = documents([(i, "=" * 80 + n, None, None) for i, n in enumerate(numbers)])
    found = {r.doc_id for r in lines.repeated_lines(docs).collect() if r.repeated}
    assert found == set(np.flatnonzero(lines.near_an_earlier(["=" * 20 + n for n in numbers], 2)).tolist()) >= set(range(10, 4000, 10))


def test_mix_meets_targets(spark, documents):
    docs = documents([(i, "w " * (1 + i % 5), None, "abc"[min(2, i % 10)]) for i in range(2000)] + [(-1, None, None, None)])
    rows = mixing.mix_report(docs).collect()
    total = sum(r.size for r in rows)
    by_target: dict[float, int] = {}
    for r in rows:
        assert r.taken <= 3 * r.size
        by_target[r.target] = by_target.get(r.target, 0) + r.taken
    assert all(abs(target - taken) <= 15 for target, taken in by_target.items())
    assert abs(sum(by_target) - total) < 1e-6 * total


def test_shards_are_even_and_keep_groups(spark, documents):
    docs = documents([(i, f"t{i // 3}" if i < 90 else "same" if i < 150 else f"u{i}", None, None) for i in range(401)])
    rows = sharding.shard_report(docs, 10).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [40] * 9 + [41]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    where: dict[int, set[int]] = {}
    for r in rows:
        where.setdefault(r.text_crc32, set()).add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) <= 4


def test_neighbours_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 16)).round(3)
    vectors[700:760] = vectors[700]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16)]
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, ids in found.items():
        scores = vectors.astype(np.float32).astype(float) @ vectors[q].astype(np.float32)
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(1500), -scores.round(9)))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def _recall(spark, vectors: np.ndarray, every: int = 20) -> float:
    """Part of the true 20 nearest that are found."""
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found: dict[int, set[int]] = {}
    for r in neighbours.nearest_neighbours(rows, every).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, len(vectors), every):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:20].tolist()))
    return hits / 20 / len(range(0, len(vectors), every))


def test_neighbours_recall_needs_a_whole_search(spark, monkeypatch):
    # Blocks so small, and steps so short, that graph and search must go on until they are finished.
    for name, value in {"BLOCK": 40, "ORDERINGS": 2, "LOOKED_AT": 8, "ENTRIES": 1}.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = np.random.default_rng(1).standard_normal((5000, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert _recall(spark, vectors, 40) >= 0.95


def test_neighbours_recall_beside_very_long_vectors(spark, monkeypatch):
    for name, value in {"BLOCK": 40, "ORDERINGS": 2, "LOOKED_AT": 8, "ENTRIES": 1}.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = np.random.default_rng(1).standard_normal((5000, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7:10] *= 1000
    assert _recall(spark, vectors, 40) >= 0.9


def test_held_out_languages_and_quality(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    found = language.language_report(docs).join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.93 * found.count()
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    judged = quality.quality_report(docs, labels, 200).join(labels, "doc_id").where("not base_failed")
    assert judged.where("kept = (quality = 1)").count() >= 0.93 * judged.count()


def test_texts_without_letters_have_no_language(spark, documents):
    words = {"en": "the house and the river with a garden", "de": "das Haus und der Fluss mit einem Garten"}
    rows = [(2 * i + n, f"{words[lang]} {i}", lang, None) for i in range(60) for n, lang in enumerate(words)]
    rows += [(900 + i, text, "de", None) for i, text in enumerate([None, "", " \n", "123 456", "!? --", "٣٤"])]
    found = {r.doc_id: r for r in language.language_report(documents(rows)).collect()}
    assert all((r.lang_pred, r.score, r.rejected) == ("und", 0, True) for i, r in found.items() if i >= 900)
    assert {r.lang_pred for i, r in found.items() if i < 900} == {"en", "de"}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_markers_in_texts_are_encoded_as_the_tokenizer_does(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["a <|endoftext|>  b", "<|endoftext|>", "end.<|endoftext|>, x<|startoftext|>\n<|endoftext", "plain  text.  "]
    batch = tokens.pa.RecordBatch.from_pydict({"text": texts})
    (_, ids, begins), = tokens.encoded([batch], path, 7)
    for text, a, b in zip(texts, begins, begins[1:]):
        assert ids[a:b].tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 7]


def test_empty_table(spark, documents):
    none = documents([])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (secrets.secret_report(none), language.language_report(none), simhash.near_duplicate_report(none),
                   tokens.token_file_report(none, path), lines.line_report(none), mixing.mix_report(none),
                   sharding.shard_report(none), packing.pack_documents(none, path),
                   quality.quality_report(none, spark.createDataFrame([], "doc_id long, quality int")),
                   neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.collect() == []
