"""The corpus pipeline, whole and by stage, on odd rows and beside columns of any name."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tillwise.llm.tables import stored

CLASHING = ["score", "lang_pred", "rejected", "repeated", "text_key", "kept_id", "id", "key", "from", "row", "kept_text",
            "shuffle", "a.b"]


@pytest.fixture
def docs(documents):
    pick = random.Random(3)
    words = {"en": "the a house river with and garden light of to".split(), "de": "das ein Haus Fluss mit und Garten ist von zu".split()}
    rows = []
    for i in range(120):
        lang = "en" if i % 3 else "de"
        text = "\n".join(" ".join(pick.choice(words[lang]) for _ in range(30)) for _ in range(3))
        rows.append((i, text, lang, f"s{i % 2}" if i % 5 else None))
    rows += [(200, None, "en", "s0"), (201, "", None, None), (202, "12 34", "de", "s1"), (203, *rows[7][1:]), rows[8]]
    return documents(rows).selectExpr("*", "cast(length(text) as long) n_chars", *[f"'mine {c}' as `{c}`" for c in CLASHING])


def test_stages_keep_all_other_columns(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stored(stage(spark, docs, ""), name)
        assert docs.columns[-len(CLASHING):] == CLASHING and 0 < docs.count() <= 2 * before
        for row in docs.distinct().collect():
            assert [row[c] for c in CLASHING] == [f"mine {c}" for c in CLASHING]
        if name == "known_language":
            assert docs.where("doc_id in (200, 201, 202)").isEmpty()
        if name == "new_lines":
            assert docs.where("doc_id = 203").first().text.strip() == ""  # a copy of another's lines
    pieces = corpus_pipeline.sequences(spark, docs, "").collect()
    assert len(pieces) == docs.count()


def test_whole_pipeline(spark, docs, scratch_dir):
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).count() > 0


def test_pipeline_without_documents(spark, docs, scratch_dir):
    docs.limit(0).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
