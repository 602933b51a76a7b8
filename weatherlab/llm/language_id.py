"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed letter trigrams. Each
language's training vectors are clustered, and a text takes the language of
the centroid with the highest cosine similarity. Texts too far from every
centroid can be rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import share_of

DIMS = 4096
UNKNOWN = "und"
#: About so many labelled documents of each language are learned from.
ROWS_PER_LANGUAGE = 400
CLUSTERS = 4
#: A text is rejected if it is less similar to its centroid than this part of what nearly all training texts reach.
REJECT_SHARE = 0.25
#: ASCII bytes other than letters read as blanks.
LETTER_BYTES = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def trigram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the trigrams of the lower-cased text's bytes."""
    b = np.frombuffer((" " + (text or "").lower() + " ").encode().translate(LETTER_BYTES), np.uint8).astype(np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(codes[(b[:-2] != 32) | (b[1:-1] != 32)], minlength=DIMS)


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids with their languages, and a least similarity each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts.astype(np.float32)) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, similarity and whether the text is rejected."""
        names: list[str] = []
        scores: list[float] = []
        rejected: list[bool] = []
        for at in range(0, len(texts), 256):
            part = texts[at : at + 256]
            near = self.vectors(np.stack([trigram_counts(t) for t in part])) @ self.centroids.T
            best = near.argmax(1) if self.languages else np.zeros(len(part), int)
            for text, row, k in zip(part, near, best):
                known = bool(self.languages) and has_letter(text)
                names.append(self.languages[k] if known else UNKNOWN)
                scores.append(float(min(1.0, row[k])) if known else 0.0)
                rejected.append(not known or bool(row[k] < self.least[k]))
        return names, scores, rejected


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def clustered(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Centroids of spherical k-means, started from texts far from one another."""
    picked = [0]
    while len(picked) < min(clusters, len(vectors)):
        picked.append(int((vectors @ vectors[picked].T).max(1).argmin()))
    centroids = vectors[picked]
    for _ in range(10):
        own = (vectors @ centroids.T).argmax(1)
        centroids = unit(np.stack([vectors[own == k].sum(0) if (own == k).any() else c for k, c in enumerate(centroids)]))
    return centroids


def fit_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of a bounded sample of ``docs``; rows without either are left out.

    Trigrams are counted in tasks; the driver gets ``DIMS`` numbers per sampled row.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    wanted = F.lit(False)
    for lang, count in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & share_of(count, rows_per_language))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [trigram_counts(t).astype(np.uint32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(counts, pa.binary())], ["lang", "counts"])

    rows = labelled.where(wanted).mapInArrow(count, "lang string, counts binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["lang"], r["counts"]))
    if not rows:
        return LanguageModel(np.ones(DIMS, np.float32), np.zeros((1, DIMS), np.float32), [], np.zeros(1))
    counts = np.stack([np.frombuffer(r["counts"], np.uint32) for r in rows])
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors = unit(np.log1p(counts.astype(np.float32)) * idf)
    langs = np.array([r["lang"] for r in rows])
    centroids, languages, least = [], [], []
    for lang in sorted(sizes):
        if len(own := vectors[langs == lang]):
            found = clustered(own, CLUSTERS)
            centroids.append(found)
            languages += [lang] * len(found)
            least += [REJECT_SHARE * float(np.quantile((own @ found.T).max(1), 0.01))] * len(found)
    return LanguageModel(idf, np.concatenate(centroids), languages, np.array(least))


def _with_prediction(docs: DataFrame, model: LanguageModel, result: Callable, schema) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield result(batch, *shared.value.predict(batch.column("text").to_pylist()))

    return docs.mapInArrow(predict, schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected``.

    Texts that are NULL or have no letter get ``und``, score 0, and are rejected.
    """

    def result(batch: pa.RecordBatch, names: list[str], scores: list[float], rejected: list[bool]) -> pa.RecordBatch:
        columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "rejected"])

    narrow = docs.select("doc_id", "text")
    schema = f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    return _with_prediction(narrow, model, result, schema)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows that the model rejects; all columns stay as they are."""

    def result(batch: pa.RecordBatch, names: list[str], scores: list[float], rejected: list[bool]) -> pa.RecordBatch:
        return batch.filter(pa.array([not r for r in rejected], pa.bool_()))

    return _with_prediction(docs, model, result, docs.schema)


def language_report(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predictions for all ``docs`` by a model learned from those not ``held_out``, a condition on ``doc_id``."""
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
