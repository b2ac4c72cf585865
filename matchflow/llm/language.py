"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed two- and three-byte n-grams. Each language has a few centroids, found
by spherical k-means on a bounded sample of labelled texts, since texts of one language come in
several styles. The most similar centroid names the language; a text farther from it than almost all
of the centroid's own texts is flagged as rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import byte_slices, ready_for_texts, stored
from matchflow.sources.tables import read_table

BUCKETS = 4096
#: About this many labelled texts per language shape its centroids.
SAMPLE_TEXTS = 2000
CENTROIDS = 4
ROUNDS = 12
#: Share of a centroid's own texts that its rejection distance leaves out.
REJECTED_SHARE = 0.005
UNKNOWN = "und"

FOUND = "struct<lang:string,score:double,rejected:boolean>"
_LETTER = re.compile(r"[^\W\d_]")  # and some numerals, such as ½ and Ⅷ
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters_of(text: bytes) -> bytes:
    """The words of `text` in lower case, each between single spaces, without digits and ASCII symbols."""
    return b" " + b" ".join(text.decode().lower().encode().translate(_LETTERS).split()) + b" \0\0"


def counts_of(texts: list[bytes]) -> np.ndarray:
    """Hashed counts of two- and three-byte n-grams, one row per text."""
    parts = [letters_of(text) for text in texts]
    joined = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(part) for part in parts])[:-2]
    pairs = (joined[:-2] << np.uint32(8)) | joined[1:-1]
    triples = (pairs << np.uint32(8)) | joined[2:]
    table = np.zeros(len(texts) * BUCKETS, np.int64)
    for grams, used in ((pairs + np.uint32(1 << 24), joined[1:-1] > 0), (triples, joined[2:] > 0)):
        used &= joined[:-2] > 0
        bucket = (grams[used] * np.uint32(2654435761)) >> np.uint32(20)
        table += np.bincount(row[used] * BUCKETS + bucket, minlength=len(table))
    return table.reshape(len(texts), BUCKETS)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts) * idf)


@dataclass
class Centroids:
    idf: np.ndarray
    languages: list[str]
    points: np.ndarray
    least: np.ndarray  # lowest usual similarity of each centroid's own texts

    def nearest(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        similar = weighted(counts_of(texts), self.idf) @ self.points.T
        best = similar.argmax(axis=1)
        return best, np.clip(similar[np.arange(len(texts)), best], 0, 1)


def cluster(rows: np.ndarray, count: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and for each the similarity that nearly all its rows reach.
    The first centroids are rows far apart from each other."""
    points = rows[:1]
    while len(points) < min(count, len(rows)):
        points = np.concatenate([points, rows[[(rows @ points.T).max(axis=1).argmin()]]])
    for _ in range(rounds):
        own = (rows @ points.T).argmax(axis=1)
        points = unit_rows(np.stack([rows[own == k].sum(axis=0) if (own == k).any() else points[k] for k in range(len(points))]))
    similar = rows @ points.T
    own = similar.argmax(axis=1)
    least = [np.quantile(similar[own == k, k], REJECTED_SHARE) if (own == k).any() else 1.0 for k in range(len(points))]
    return points, np.array(least)


def _all_texts(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [counts_of(part) for _, part in byte_slices(column.combine_chunks())]


def fit(labelled: DataFrame) -> Centroids | None:
    """Centroids from `labelled` (key, text, lang); None when no text has both a letter and a language.

    Each language is sampled by the hash of `key` to about `SAMPLE_TEXTS` texts and clustered in one task.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = stored(usable.groupBy("lang").agg(F.count("*").alias("texts")), "language-counts")
    place = F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = stored(usable.join(counts, "lang").filter(place * F.col("texts") < SAMPLE_TEXTS).select("lang", "text"), "language-sample")

    def document_counts(table: pa.Table) -> pa.Table:
        seen = sum((counts > 0).sum(axis=0) for counts in _all_texts(table["text"]))
        return pa.table({"texts": [len(table)], "seen": [seen.astype(np.int64).tobytes()]})

    known = sample.groupBy("lang").applyInArrow(document_counts, "texts bigint, seen binary").collect()
    if not known:
        return None
    idf = np.log((1 + sum(r.texts for r in known)) / (1 + sum(np.frombuffer(r.seen, np.int64) for r in known))) + 0.1

    def centroids(table: pa.Table) -> pa.Table:
        rows = np.concatenate([weighted(counts, idf).astype(np.float32) for counts in _all_texts(table["text"])])
        rows = rows[rows.any(axis=1)]
        points, least = cluster(rows) if len(rows) else (rows, np.zeros(0))
        return pa.table({"lang": [table["lang"][0].as_py()] * len(points), "point": [p.astype(np.float32).tobytes() for p in points],
                         "least": least.astype(np.float64)})

    found = sample.groupBy("lang").applyInArrow(centroids, "lang string, point binary, least double").collect()
    if not found:
        return None
    found.sort(key=lambda r: (r.lang, r.point))
    return Centroids(idf, [r.lang for r in found], np.stack([np.frombuffer(r.point, np.float32) for r in found]), np.array([r.least for r in found]))


def identified(text: Column, centroids: Centroids | None) -> Column:
    """A `FOUND` struct for each text: the language of the nearest centroid, the cosine to it, and
    whether the text lies too far from it to be trusted. Null texts and texts without a letter are
    `und` with score 0, and so is everything when nothing was learned."""

    def identify(texts: pa.Array) -> pa.Array:
        langs, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        if centroids is not None:
            for start, part in byte_slices(texts):
                best, score = centroids.nearest(part)
                for k, text in enumerate(part):
                    if any(found[0].isalpha() for found in _LETTER.finditer(text.decode())):
                        langs[start + k], scores[start + k] = centroids.languages[best[k]], score[k]
                        rejected[start + k] = score[k] < centroids.least[best[k]]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores), pa.array(rejected)], ["lang", "score", "rejected"])

    return F.arrow_udf(identify, FOUND)(text)


def language_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every text of `documents`, learned from the two thirds that aren't held out."""
    ready_for_texts(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    documents = read_table(spark, tables, "documents")
    centroids = fit(documents.filter(~held_out).select(F.col("doc_id").alias("key"), "text", "lang"))
    rows = documents.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), centroids).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
