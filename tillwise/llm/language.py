"""Language identification with several centroids per language in character n-gram space.

A text becomes a normalised TF-IDF vector of hashed byte trigrams.  Each
language's training texts are clustered, and a text gets the language of the
centroid with the largest cosine.  A text too far from every centroid is marked
as rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tillwise.llm.text_arrays import chunks

N_GRAMS = 4096
#: The languages' training texts: so many are clustered for each; counts take in all of them.
CLUSTERED_TEXTS = 250
CLUSTERS = 4
#: A text is rejected if its closeness is below this share of the least that a clustered text has to its centroid.
LEAST_SHARE = 0.25

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[:65] = 32  # signs, digits and white space are alike


@dataclass(frozen=True)
class LanguageModel:
    languages: np.ndarray  # of each centroid
    centroids: np.ndarray
    floors: np.ndarray
    weights: np.ndarray  # inverse document frequencies


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Dampened counts of each text's hashed trigrams, one row for each text."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, N_GRAMS), np.float32)
    folded = _FOLDED[data]
    gram = (folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77) + folded[2:] * np.uint32(0xC2B2AE3D))
    gram = (gram ^ (gram >> np.uint32(15))) % np.uint32(N_GRAMS)
    text = np.repeat(np.arange(n), np.diff(offsets))
    sign = folded == 32
    # Inside one text, with letters on at least one side of every sign.
    counted = (text[:-2] == text[2:]) & ~(sign[1:-1] & (sign[:-2] | sign[2:]))
    counts = np.bincount(text[:-2][counted] * N_GRAMS + gram[counted], minlength=n * N_GRAMS).reshape(n, N_GRAMS)
    return np.log1p(counts, dtype=np.float32)


def _closeness(vectors: np.ndarray, cosines: np.ndarray, centroids: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Cosine to the own centroid as a share of the most that so many different n-grams can reach.

    A short text has few n-grams, so its cosine is small even if all of them are typical.
    """
    reach = np.sqrt(np.cumsum(np.sort(centroids ** 2, axis=1)[:, ::-1], axis=1))
    grams = np.maximum((vectors > 0).sum(axis=1), 1)
    return cosines[np.arange(len(own)), own] / np.maximum(reach[own, grams - 1], 1e-12)


def _normal(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clustered(vectors: np.ndarray, k: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts; centroids, and the least closeness of a member to its centroid."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = _normal(np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centroids[c]
                                      for c in range(len(centroids))]))
    cosines = vectors @ centroids.T
    own = cosines.argmax(axis=1)
    closeness = _closeness(vectors, cosines, centroids, own)
    least = np.array([closeness[own == c].min() if (own == c).any() else 1.0 for c in range(len(centroids))])
    return centroids, least


def fit(labelled: DataFrame, clustered_texts: int = CLUSTERED_TEXTS, clusters: int = CLUSTERS) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without text or language are left out.

    Document frequencies come from all rows.  About ``clustered_texts`` texts of
    each language, chosen by a hash of the text, are clustered in one task for
    each language.
    """
    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(N_GRAMS, np.int64), 0
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                held += (_counts(data, offsets) > 0).sum(axis=0)
                n += rows.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(N_GRAMS + 1), pa.int32()), pa.array([*held.tolist(), n])],
                                         ["gram", "texts"])

    known = labelled.where("text is not null and lang is not null")
    totals = (known.select("text").mapInArrow(frequencies, "gram int, texts long")
              .groupBy("gram").agg(F.sum("texts").alias("texts")).collect())  # one row for each n-gram
    held = np.zeros(N_GRAMS + 1)
    for gram, texts in totals:
        held[gram] = texts
    weights = np.log((1 + held[-1]) / (1 + held[:-1])).astype(np.float32) + np.float32(0.1)

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        batch = pa.RecordBatch.from_pandas(texts.sort_values("text")[["text"]], preserve_index=False)
        vectors = _normal(np.concatenate([_counts(d, o) for _, d, o in chunks(batch)]) * weights)
        centroids, least = _clustered(vectors[vectors.any(axis=1)], clusters) if vectors.any() else (vectors[:0], [])
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centroids), "least": least})

    # One row for each language, of which there are few.
    share = known.groupBy("lang").agg((F.lit(clustered_texts) / F.count(F.lit(1))).alias("share"))
    point = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(F.broadcast(share), "lang").where(point < F.col("share")).select("lang", "text")
    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, least double").collect()
    found.sort(key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel(np.array([r["lang"] for r in found], object),
                         np.array([r["centroid"] for r in found], np.float32).reshape(-1, N_GRAMS),
                         np.array([r["least"] for r in found]) * LEAST_SHARE, weights)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to ``docs``.

    A text that is null or has no letter gets 'und', score 0 and is rejected.
    One that is too far from all centroids is rejected, but keeps the nearest
    language and its score.  Whole texts count, however long; repeated rows each get
    the same result; an empty table stays empty.  ``docs`` must not have columns of
    the new names.
    """
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch, "_letters"):
                vectors = _normal(_counts(data, offsets) * model.weights)
                cosines = vectors @ model.centroids.T
                best = cosines.argmax(axis=1)
                score = cosines[np.arange(len(best)), best].clip(0, 1).astype(float)
                far = _closeness(vectors, cosines, model.centroids, best) < model.floors[best]
                none = rows.columns[-1].is_null().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(np.where(none, "und", model.languages[best]), pa.string()),
                     pa.array(np.where(none, 0.0, score)), pa.array(none | far)], [*names, "lang_pred", "score", "rejected"])

    names = docs.columns
    letters = docs.withColumn("_letters", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    if not len(model.languages):
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "rejected": F.lit(True)})
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("rejected", BooleanType())])
    return letters.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Learn from the documents not held out, and predict the language of all."""
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
