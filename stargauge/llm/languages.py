"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over letter trigrams
tells the languages that have it from those that have not, and a text gets the language
whose codeword costs the least loss over all bits, clearer bits weighing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .partial_sums import summed_tables
from .quality import held_out
from .storage import table
from .words import row_spans, text_bytes

SLOT_BITS = 16
UNKNOWN = "und"

# Letters keep a lower-case byte; everything else becomes one separator.
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, slot of the trigram that ends at each byte, text bounds).

    A trigram never crosses texts: each text starts after separators. Slot 0 means no letter.
    """
    offsets, raw = text_bytes(texts)
    for first, last in row_spans(offsets):
        data = _LETTERS[raw[offsets[first]:offsets[last]]]
        bounds = offsets[first:last + 1] - offsets[first]
        one, two = np.zeros_like(data), np.zeros_like(data)
        one[1:], two[2:] = data[:-1], data[:-2]
        starts = bounds[:-1][np.diff(bounds) > 0]
        one[starts] = two[starts] = 0
        seconds = starts[starts + 1 < len(data)] + 1
        two[seconds] = 0
        gram = data | (one << np.uint32(8)) | (two << np.uint32(16))
        slots = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
        slots[gram == 0] = 0
        yield first, last, slots, bounds


def language_counts(docs: DataFrame) -> dict[str, np.ndarray]:
    """Trigram counts of each language over all rows of ``docs`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(langs.tolist()):
                chosen = batch.column(1).filter(pa.array(langs == lang))
                for _, _, slots, _ in _trigrams(chosen):
                    sums[lang] = sums.get(lang, 0) + np.bincount(slots, minlength=1 << SLOT_BITS)
        return sums

    return summed_tables(docs.select("lang", "text"), count)


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """One row of +1 and -1 per language. Up to six languages get every useful split; more get
    the random code, out of many, whose closest two codewords differ most."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    best, widest = None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], size=(languages, int(8 * np.ceil(np.log2(languages)))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = (code.shape[1] - code @ code.T + np.eye(languages) * 1e9).min()
        if apart > widest:
            best, widest = code, apart
    return best


class CodeClassifier:
    """Weights of every bit's trigram classifier, and the codewords they are decoded with."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages))
        shares = np.array([(counts[k] + 0.1) / (counts[k] + 0.1).sum() for k in self.languages]).reshape(len(self.languages), 1 << SLOT_BITS)
        self.weights = np.zeros((1 << SLOT_BITS, self.code.shape[1]), np.float32)
        for bit in range(self.code.shape[1]) if len(self.languages) > 1 else ():
            yes = self.code[:, bit] > 0
            self.weights[:, bit] = np.log(shares[yes].mean(axis=0) / shares[~yes].mean(axis=0))
        self.weights[0] = 0

    def decode(self, sums: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(best language's index, its probability, how far the next one is behind) per text."""
        margin = sums / np.sqrt(np.maximum(grams, 1))[:, None]
        loss = np.logaddexp(0, -margin[:, None, :] * self.code[None])
        trust = np.abs(margin) / np.maximum(np.abs(margin).sum(axis=1, keepdims=True), 1e-9)
        cost = (loss * (trust[:, None, :] + 1 / margin.shape[1])).sum(axis=2)
        odds = np.exp(cost.min(axis=1, keepdims=True) - cost)
        odds /= odds.sum(axis=1, keepdims=True)
        ranked = np.sort(odds, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if odds.shape[1] > 1 else 0)
        return cost.argmin(axis=1), ranked[:, -1], lead


def identify_languages(docs: DataFrame, labelled: DataFrame, clear_lead: float = 0.2) -> DataFrame:
    """Predict every text's language from those of ``labelled`` (lang, text; null lang is ignored).

    Returns one row per input row: doc_id, lang_pred, score (0 to 1) and ambiguous (the second
    language comes within ``clear_lead``). A text that is null or has no letter, and any text
    when nothing is labelled, gets ``und`` with score 0.
    """
    model = CodeClassifier(language_counts(labelled.where("lang is not null")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = batch.num_rows
            names, score, lead = np.full(rows, UNKNOWN, dtype=object), np.zeros(rows), np.zeros(rows)
            for first, last, slots, bounds in _trigrams(batch.column(1)) if known.languages else ():
                full = np.diff(bounds) > 0
                if not full.any():
                    continue
                sums = np.zeros((last - first, known.code.shape[1]))
                sums[full] = np.add.reduceat(known.weights[slots], bounds[:-1][full], axis=0)
                grams = np.diff(np.concatenate(([0], np.cumsum(slots > 0)))[bounds])
                best, sure, ahead = known.decode(sums, grams)
                ascii_only = np.diff(np.concatenate(([0], np.cumsum(_plain_letters(batch.column(1), first, last))))[bounds]) > 0
                for i in np.flatnonzero(grams > 0).tolist():
                    # Bytes of other scripts may be signs; only then is the text itself looked at.
                    if ascii_only[i] or any(map(str.isalpha, batch.column(1)[first + i].as_py())):
                        names[first + i], score[first + i], lead[first + i] = known.languages[best[i]], sure[i], ahead[i]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names.tolist(), pa.string()), pa.array(score), pa.array((names != UNKNOWN) & (lead < clear_lead))],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def _plain_letters(texts: pa.Array, first: int, last: int) -> np.ndarray:
    offsets, raw = text_bytes(texts)
    low = _LETTERS[raw[offsets[first]:offsets[last]]]
    return (low > 0) & (low < 128)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the lang column of those not held out."""
    docs = table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
