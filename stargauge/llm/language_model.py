"""Text scores from a log-bilinear language model trained by noise-contrastive estimation.

Frequent words are units of their own; all others share a unit with words of the same
ending. The model predicts the next unit from the two before it, and a unit's words divide
its probability by their counts in the corpus, so every word, known or not, has a normalised
probability. Training runs where the texts are: each task improves the shared parameters
over all its texts, and their mean starts the next pass.

With two context units the normaliser of every possible context is one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .quality import held_out
from .storage import most_frequent, saved, table, text_batches
from .words import Words, scan_words

OWN_UNITS = 767
ENDINGS = 256
END_UNIT = OWN_UNITS + ENDINGS
UNITS = END_UNIT + 1
WIDTH = 32
FREQUENT = 1 << 19  # at most so many counts does every task hold; rarer words meet theirs in a join
END = np.uint64(0x1F3D5B79)  # the word hash that stands for the end of a text


class Counts(NamedTuple):
    """The most frequent words by hash, their counts and their units."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray


def _endings(words: Words) -> np.ndarray:
    """A class from 0 to ENDINGS - 1 by the last two bytes of each word."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    return (last * 31 + before * 7) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n): occurrences of every word of all texts by hash; each text has one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings, ends = [np.array([END])], [np.array([0])], batch.num_rows
            for words in scan_words(batch.column(0)):
                hashes.append(words.hashes)
                endings.append(_endings(words))
            found, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            n[found == END] += ends - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.concatenate(endings)[first].astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    return (texts.select("text").mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def frequent_words(counts: DataFrame) -> Counts:
    top = most_frequent(counts, FREQUENT).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    units = top["ending"].to_numpy().astype(np.int64) + OWN_UNITS
    ranked = np.lexsort((words.view(np.int64), -n))
    own = ranked[words[ranked] != END][:OWN_UNITS]
    units[own] = np.arange(len(own))
    units[words == END] = END_UNIT
    order = np.argsort(words)
    return Counts(words[order], n[order], units[order])


class Tokens(NamedTuple):
    """Tokens of several texts, each closed by its end; ``bounds`` are the texts' first tokens."""

    hashes: np.ndarray
    units: np.ndarray
    one: np.ndarray
    two: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def unit_tokens(words: Words, known: Counts) -> Tokens:
    """Units of all tokens with the two before each; counts of frequent words, else -1."""
    rows = np.repeat(np.arange(words.rows), np.diff(words.edges))
    hashes = np.full(len(rows) + words.rows, END)
    place = np.arange(len(rows)) + rows
    hashes[place] = words.hashes
    units = np.full(len(hashes), END_UNIT)
    units[place] = _endings(words) + OWN_UNITS
    counts = np.full(len(hashes), -1)
    if len(known.words):
        at = np.minimum(np.searchsorted(known.words, hashes), len(known.words) - 1)
        found = known.words[at] == hashes
        units[found], counts[found] = known.units[at[found]], known.counts[at[found]]
    one, two = np.full(len(units), END_UNIT), np.full(len(units), END_UNIT)
    one[1:], two[2:] = units[:-1], units[:-2]
    bounds = words.edges[:-1] + np.arange(words.rows)
    two[np.minimum(bounds + 1, len(two) - 1)] = END_UNIT
    two[bounds] = END_UNIT
    return Tokens(hashes, units, one, two, counts, bounds)


class LogBilinear:
    """Context vectors of both places, target vectors and biases of all units."""

    def __init__(self, shares: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.noise = shares
        self.params = [rng.normal(0, 0.1, (UNITS, WIDTH)).astype(np.float32) for _ in range(3)] + [np.log(shares).astype(np.float32)]
        self.steps = [np.full_like(p, 0.1) for p in self.params]

    def train(self, units: np.ndarray, one: np.ndarray, two: np.ndarray, rng: np.random.Generator, noise: int = 64, rate: float = 0.1) -> None:
        """One step of noise-contrastive estimation over a batch; all its tokens share the noise."""
        first, second, target, bias = self.params
        context = first[one] + second[two]
        drawn = rng.choice(UNITS, noise, p=self.noise)
        chance = np.log(noise * self.noise).astype(np.float32)
        real = np.einsum("ij,ij->i", context, target[units]) + bias[units] - chance[units]
        false = context @ target[drawn].T + (bias[drawn] - chance[drawn])
        # Errors of telling words of the text (1) from noise (0).
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        down = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        back = up[:, None] * target[units] + down @ target[drawn]
        size = np.float32(len(units))
        moves = [self._by_unit(one, back), self._by_unit(two, back), self._by_unit(units, up[:, None] * context),
                 np.bincount(units, up, UNITS).astype(np.float32)]
        np.add.at(moves[2], drawn, down.T @ context)
        np.add.at(moves[3], drawn, down.sum(axis=0))
        for p, s, g in zip(self.params, self.steps, moves):
            g /= np.sqrt(size)
            s += g * g
            p += rate * g / np.sqrt(s)

    @staticmethod
    def _by_unit(units: np.ndarray, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((UNITS, rows.shape[1]), np.float32)
        order = np.argsort(units.astype(np.uint16), kind="stable")
        ranked = units[order]
        starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        out[ranked[starts]] = np.add.reduceat(rows[order], starts, axis=0)
        return out

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each context unit adds to each next unit's log-probability, and every context's normaliser."""
        first, second, target, bias = (p.astype(float) for p in self.params)
        one, two = first @ target.T, second @ target.T + bias
        high_one, high_two = one.max(axis=1, keepdims=True), two.max(axis=1, keepdims=True)
        total = np.exp(one - high_one) @ np.exp(two - high_two).T
        return one.astype(np.float32), two.astype(np.float32), (np.log(total) + high_one + high_two.T).astype(np.float32)


def train_model(texts: DataFrame, known: Counts, shares: np.ndarray, passes: int = 2, batch_tokens: int = 8192) -> LogBilinear:
    """Train over every text in ``passes`` passes; tasks' results are averaged by their tokens."""
    sc = texts.sparkSession.sparkContext
    words = sc.broadcast(known)
    model = LogBilinear(shares)
    for number in range(passes):
        start = sc.broadcast(model)

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = LogBilinear(start.value.noise)
            own.params, own.steps = [p.copy() for p in start.value.params], [s.copy() for s in start.value.steps]
            rng, seen = np.random.default_rng(number), 0
            for batch in batches:
                for found in scan_words(batch.column(0)):
                    tokens = unit_tokens(found, words.value)
                    mixed = rng.permutation(len(tokens.units))
                    for at in range(0, len(mixed), batch_tokens):
                        chosen = mixed[at:at + batch_tokens]
                        own.train(tokens.units[chosen], tokens.one[chosen], tokens.two[chosen], rng)
                    seen += len(mixed)
            if seen:
                flat = np.concatenate([x.ravel() for x in own.params + own.steps]).astype(np.float64) * seen
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([flat.tobytes()], pa.binary())], ["seen", "params"])

        with text_batches(texts.sparkSession):
            parts = texts.select("text").mapInArrow(improve, "seen long, params binary").withColumn("part", F.spark_partition_id()).rdd
        add = lambda x, y: (x[0] + y[0], (np.frombuffer(x[1]) + np.frombuffer(y[1])).tobytes())
        # Two levels: no task adds up more than about the square root of all parts.
        groups = math.isqrt(parts.getNumPartitions()) + 1
        summed = (parts.map(lambda r: (r["part"] % groups, (r["seen"], bytes(r["params"])))).reduceByKey(add, groups)
                  .map(lambda kv: (0, kv[1])).reduceByKey(add, 1).collect())
        if not summed:
            break
        seen, flat = summed[0][1]
        flat, at = np.frombuffer(flat) / seen, 0
        for group in (model.params, model.steps):
            for i, old in enumerate(group):
                group[i] = flat[at:at + old.size].reshape(old.shape).astype(np.float32)
                at += old.size
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by a model that learns from all texts of ``training``.

    Returns one row per input row: doc_id, n_tokens (words and one end), n_known (tokens that the
    training texts have), train_tokens, base_score (log10 probability by smoothed word counts) and
    score (that of the model). Null and empty texts are an end alone.
    """
    sc = docs.sparkSession.sparkContext
    counts = saved(word_counts(training), "words")
    known = frequent_words(counts)
    own = known.words[known.units < OWN_UNITS].view(np.int64).tolist()
    # Mass of each unit: its words' counts and half of one for each, and for one unseen word.
    unit_mass = np.full(UNITS, 0.5)
    for r in counts.where(~F.col("word").isin(*own) if own else F.lit(True)).groupBy("ending", (F.col("word") == int(END)).alias("end")).agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        unit_mass[END_UNIT if r["end"] else r["ending"] + OWN_UNITS] += r["mass"]
    mine = known.units < OWN_UNITS
    unit_mass[known.units[mine]] = known.counts[mine] + 0.5
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = train_model(training, known, unit_mass / unit_mass.sum())
    shared = sc.broadcast((known, *model.tables(), np.log10(unit_mass)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, one, two, total, mass = shared.value
        for batch in batches:
            out, rare = [], []
            for words in scan_words(batch.column(1)):
                t = unit_tokens(words, known)
                chance = (one[t.one, t.units] + two[t.two, t.units] - total[t.one, t.two]) / np.log(10) - mass[t.units]
                seen = t.counts >= 0
                weight = np.where(seen, np.log10(np.maximum(t.counts, 0) + 0.5), 0)
                out.append([np.diff(np.append(t.bounds, len(t.units))), *(np.add.reduceat(x, t.bounds) for x in (seen.astype(np.int64), weight, chance.astype(float)))])
                left = np.concatenate(([0], np.cumsum(~seen)))[np.append(t.bounds, len(seen))]
                words_left = t.hashes[~seen].view(np.int64)
                rare += [words_left[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())]
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * 4
            ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))),
                 pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *rare]))],
                ["doc_id", "n_tokens", "seen", "weight", "chance", "rare"])

    kind = dict(docs.dtypes)["doc_id"]
    scored = saved(
        docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_tokens long, seen long, weight double, chance double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    # Rarer words look up their counts; unseen ones count as none.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_weight")))
    weight = F.col("weight") + F.coalesce("rare_weight", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("seen") + F.coalesce("rare_seen", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"), (weight + F.col("chance")).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from those of four of five folds."""
    docs = table(spark, folder, "documents")
    apart = held_out(fold=1)
    return score_texts(docs, docs.where(~apart)).withColumn("held_out", apart)
