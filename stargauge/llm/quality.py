"""Document quality by a regularised quadratic discriminant over transformed text statistics.

Each class of labelled documents is described by the mean and covariance of its statistics;
the covariance is shrunk towards the pooled one and its diagonal, so that a rare class stays
invertible. A document's score is the logistic of the difference of both log densities,
with Mahalanobis distances taken through the classes' Cholesky factors, computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved, table
from .words import mix, row_spans, scan_words, text_bytes

STATISTICS = (
    "words", "word_length", "capitals", "capital_words", "digits", "stops", "marks", "bars", "symbols",
    "lines", "distinct", "repeats", "short_words", "long_words",
)

_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _bytes_of(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_CLASSES = {"digits": _bytes_of(b"0123456789"), "stops": _bytes_of(b".,;:"), "marks": _bytes_of(b"!?"), "bars": _bytes_of(b"|<>{}[]\\"),
            "symbols": _bytes_of(b"#$%&*+=@^~_/"), "lines": _bytes_of(b"\n")}


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, finite for none and all."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts count as no words."""
    out = np.zeros((len(texts), len(STATISTICS)))
    offsets, raw = text_bytes(texts)
    for (first, last), words in zip(row_spans(offsets), scan_words(texts)):
        data = raw[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]

        def total(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(mask)))[bounds])

        def per_row(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(mask)))[words.edges])

        n, length = np.diff(words.edges), words.ends - words.starts
        row = np.repeat(np.arange(words.rows), n)
        letters, capitals = total(_LETTER[data]), total(_CAPITAL[data])
        fresh = np.unique(mix(words.hashes ^ mix(row.astype(np.uint64))), return_index=True)[1]
        again = np.concatenate(([False], (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1]))) if len(row) else row
        values = {
            "words": np.log1p(n), "word_length": np.log((per_row(length) + 5) / (n + 1)),
            "capitals": _share(capitals, letters), "capital_words": _share(per_row(_CAPITAL[data[words.starts]]), n),
            "distinct": np.log((np.bincount(row[fresh], minlength=words.rows) + 1) / (n + 1) ** 0.85), "repeats": _share(per_row(again), n),
            "short_words": _share(per_row(length <= 3), n), "long_words": _share(per_row(length > 14), n),
        } | {name: _share(total(mask[data]), n) for name, mask in _CLASSES.items()}
        out[first:last] = np.stack([values[name] for name in STATISTICS], axis=1)
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one double per statistic, for every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values.T.copy())], ["doc_id", *STATISTICS])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


class Discriminant:
    """Two Gaussian classes; ``score`` is the probability of class 1 at equal care for both."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrink: float, ridge: float):
        """``moments``: per class, its row count, sums and sums of products of the statistics."""
        self.classes = {}
        counts = {k: m[0] for k, m in moments.items()}
        self.prior = counts.get(1, 0) / max(1, sum(counts.values()))
        means = {k: s / n for k, (n, s, _) in moments.items()}
        spread = {k: p / n - np.outer(means[k], means[k]) for k, (n, _, p) in moments.items()}
        pooled = sum(counts[k] * spread[k] for k in spread) / max(1, sum(counts.values()))
        for k in moments:
            shrunk = (1 - shrink) * spread[k] + shrink * pooled
            shrunk = shrunk + ridge * np.diag(np.diag(np.atleast_2d(pooled)) + 1e-3)
            factor = np.linalg.cholesky(shrunk)
            self.classes[k] = (means[k], np.linalg.inv(factor).T, 2 * np.log(np.diag(factor)).sum())

    def score(self, values: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:  # nothing to tell apart: the share of class 1, or a half without labels
            return np.full(len(values), self.prior if self.classes else 0.5)
        density = {k: -0.5 * (((values - mean) @ factor) ** 2).sum(axis=1) - 0.5 * size for k, (mean, factor, size) in self.classes.items()}
        odds = density[1] - density[0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(labelled: DataFrame, shrink: float = 0.1, ridge: float = 0.01) -> Discriminant:
    """Fit on all rows of ``labelled``: ``quality`` (0 or 1; others are ignored) and the statistics.

    Spark adds up counts, sums and products; their number depends on the statistics alone.
    """
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    rows = labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*[F.sum(c) for c in STATISTICS]).alias("sums"),
        F.array(*[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]).alias("products")).collect()
    moments = {}
    for r in rows:
        products = np.zeros((len(STATISTICS),) * 2)
        for (i, j), v in zip(pairs, r["products"]):
            products[i, j] = products[j, i] = v
        moments[int(r["quality"])] = (r["n"], np.array(r["sums"]), products)
    return Discriminant(moments, shrink, ridge)


def held_out(doc_id="doc_id", folds: int = 5, fold: int = 0):
    """Whether a document belongs to the fold that no model learns from, by its id alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def fit_labelled(values: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the statistics of all labelled documents that are not held out."""
    return fit(values.where(~held_out()).join(labels.select("doc_id", "quality").distinct(), "doc_id"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns.

    Texts are scored where they lie, so none is shuffled. Texts of no words are judged like any other.
    """
    model = fit_labelled(saved(document_statistics(docs), "statistics"), labels)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return docs.where(score(F.col("text")) >= threshold)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every text; ``labels`` has ``doc_id`` and ``quality``, 1 for good documents.

    Returns one row per input row: doc_id, held_out, score (0 to 1, higher is better) and
    predicted (1 if the score reaches ``threshold``). Held-out documents teach nothing; neither
    do null or other labels. Null, empty and blank texts are scored as texts of no words.
    """
    values = saved(document_statistics(docs), "statistics")
    model = fit_labelled(values, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.stack([batch.column(i + 1).to_numpy() for i in range(len(STATISTICS))], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(found))], ["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return values.mapInArrow(score, f"doc_id {kind}, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels table."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
