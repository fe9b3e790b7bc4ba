"""Rates at which to repeat or thin out documents so that a corpus meets target domain weights.

A word classifier learnt from a labelled table gives every document a probability for each
domain, so a document counts towards several. Projected-gradient least squares over all
documents then fits rates, within their bounds, for which the expected tokens of every domain
meet their targets. A step's only traffic is a few sums per domain.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved, table, with_field
from .words import scan_words

SLOT_BITS = 18
LABELLED_ROWS = 20_000


class DomainClassifier:
    """Softmax regression on which words a text has, trained in numpy on a bounded labelled sample.

    A penalty on the weights' size sets those of all words to zero that tell the domains apart
    only by chance, so a long text does not add them up.
    """

    def __init__(self, domains: list[str], texts: list[np.ndarray], passes: int = 15, penalty: float = 2e-4, least_texts: int = 5):
        """``domains`` names each text's domain, ``texts`` has the distinct word slots of each."""
        self.domains = sorted(set(domains))
        truth = np.eye(len(self.domains))[np.array([self.domains.index(d) for d in domains], dtype=int)]
        self.shares = (truth.sum(axis=0) + 1) / (len(domains) + max(1, len(self.domains)))
        self.weights = np.zeros((1 << SLOT_BITS, len(self.domains)), np.float32)
        seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]), minlength=1 << SLOT_BITS)
        kept = np.flatnonzero(seen >= least_texts)
        if len(self.domains) < 2 or not len(kept):
            return
        place = np.full(1 << SLOT_BITS, -1)
        place[kept] = np.arange(len(kept))
        rows = [place[t][place[t] >= 0] for t in texts]
        weights, steps = np.zeros((len(kept), len(self.domains))), np.full((len(kept), 1), 1e-3)
        rng = np.random.default_rng(0)
        for _ in range(passes):
            for chosen in np.array_split(rng.permutation(len(rows)), len(rows) // 200 + 1):
                slots = np.concatenate([rows[i] for i in chosen])
                row = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
                sums = np.stack([np.bincount(row, weights[slots, d], len(chosen)) for d in range(len(self.domains))], axis=1)
                miss = (self._chances(sums) - truth[chosen]) / len(chosen)
                move = np.stack([np.bincount(slots, miss[row, d], len(kept)) for d in range(len(self.domains))], axis=1)
                steps += (move ** 2).sum(axis=1, keepdims=True)
                rate = 0.1 / np.sqrt(steps)
                weights -= rate * move
                weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        self.weights[kept] = weights

    def _chances(self, sums: np.ndarray) -> np.ndarray:
        odds = sums + np.log(self.shares)
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(words, probability of each domain) of every text; without words, the domains' shares."""
        sizes, sums = [np.zeros(0, np.int64)], [np.zeros((0, len(self.domains)))]
        for n, row, slots in distinct_words(texts):
            sizes.append(n)
            sums.append(np.stack([np.bincount(row, self.weights[slots, d], len(n)) for d in range(len(self.domains))], axis=1))
        return np.concatenate(sizes), self._chances(np.concatenate(sums))


def distinct_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: words of each, then row and slot of every distinct word slot of a text."""
    for words in scan_words(texts):
        n = np.diff(words.edges)
        pairs = np.unique((np.repeat(np.arange(words.rows), n) << SLOT_BITS) | (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
        yield n, pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def fit_domains(docs: DataFrame, labelled: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DomainClassifier:
    """Learn from at most ``labelled_rows`` rows of ``labelled`` (doc_id, domain), picked by a hash of the id."""
    chosen = (labelled.where("doc_id is not null and domain is not null").select("doc_id", "domain").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(labelled_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for n, row, slots in distinct_words(batch.column(1)):
                found += [s.astype("<i4").tobytes() for s in np.split(slots, np.searchsorted(row, np.arange(1, len(n))))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["domain", "slots"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text").mapInArrow(describe, "domain string, slots binary")
              .orderBy("domain", "slots").toArrow())
    return DomainClassifier(sample["domain"].to_pylist(), [np.frombuffer(s, "<i4").astype(np.int64) for s in sample["slots"].to_pylist()])


def rates(odds: np.ndarray, steps: list[np.ndarray], repeats: float = 1.0) -> np.ndarray:
    """Every document's rate: from one, each step moves it by its domain probabilities and back into 0 to ``repeats``."""
    rate = np.full(len(odds), min(1.0, repeats))
    for step in steps:
        rate = np.clip(rate - odds @ step, 0, repeats)
    return rate


class Mixture(NamedTuple):
    """A fitted classifier and the gradient steps from a rate of one to each document's final rate."""

    classifier: DomainClassifier
    steps: list[np.ndarray]


def _excess(weights: np.ndarray, limited: np.ndarray) -> np.ndarray:
    """Turns tokens per domain into those that each domain has beyond its share.

    The share of a limited domain is one of all tokens, that of any other one of the tokens of
    all domains that are not limited.
    """
    whole = np.where(limited[None, :], 1.0, ~limited[:, None])
    share = np.where(limited, weights, weights / max(weights[~limited].sum(), 1e-300))
    return np.eye(len(weights)) - whole * share


def fit_mixture(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], repeats: float = 1.0, at_most: Collection[str] = (),
                tolerance: float = 1e-4, most_steps: int = 60) -> tuple[Mixture, DataFrame]:
    """Fit rates for which expected tokens per domain have the proportions of ``targets``.

    Domains are those of ``labelled``; one without a target gets none, and targets of domains
    without labelled documents are left out. No rate exceeds ``repeats``, so where a domain has
    too few tokens for its target, the others are thinned out to match. Targets of the domains
    ``at_most`` are upper limits: these may have less, and nothing is thinned out for them.
    Where no rates meet the targets, as every text may belong a little to an unwanted domain,
    they come close without giving up most of the corpus. Without labels every rate is one.
    Also returns doc_id, n_tokens and domain probabilities of all documents.
    """
    mixture = Mixture(fit_domains(docs, labelled), [])
    shared = docs.sparkSession.sparkContext.broadcast(mixture.classifier)
    domains = mixture.classifier.domains
    width = len(domains)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if domains:
                n, odds = shared.value.predict(batch.column(1))
            else:
                n, odds = np.concatenate([np.zeros(0, np.int64), *(np.diff(w.edges) for w in scan_words(batch.column(1)))]), np.zeros((batch.num_rows, 0))
            ends = np.arange(len(n) + 1, dtype=np.int32) * len(domains)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.ListArray.from_arrays(ends, odds.ravel())], ["doc_id", "n_tokens", "odds"])

    kind = dict(docs.dtypes)["doc_id"]
    members = saved(docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_tokens long, odds array<double>"), "domains")

    weights = np.array([max(0.0, targets.get(d, 0.0)) for d in domains])
    if not weights.any():
        return mixture, members
    weights = weights / weights.sum()
    limited = np.array([d in at_most for d in domains])
    if not weights[~limited].any():
        limited[:] = False  # limits that add up to all tokens are met only exactly
    excess = _excess(weights, limited)

    def tried(steps: list[np.ndarray]) -> list[tuple[float, np.ndarray, np.ndarray]]:
        """For each choice of the next step: how far rates are from one, tokens per domain, and how many each two domains share in documents within bounds."""
        names = ["change", *(f"sum_{i}" for i in range(width + width * width))]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(steps), len(names)))
            for batch in batches:
                odds, n = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, width), batch.column(0).to_numpy()
                before = rates(odds, mixture.steps, repeats)
                for i, step in enumerate(steps):
                    wanted = before - odds @ step
                    rate = np.clip(wanted, 0, repeats)
                    free = odds * (n * (wanted == rate))[:, None]
                    sums[i] += np.concatenate(([n @ (rate - 1) ** 2], (rate * n) @ odds, (free.T @ odds).ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(steps)), pa.int32()), *map(pa.array, sums.T)], ["choice", *names])

        found = members.select("n_tokens", "odds").mapInArrow(add, "choice int, " + ", ".join(f"{x} double" for x in names)).groupBy("choice").agg(*(F.sum(x).alias(x) for x in names)).collect()
        found = {r["choice"]: np.array(r[1:]) for r in found}
        found = [found.get(i, np.zeros(len(names))) for i in range(len(steps))]
        return [(x[0], x[1:width + 1], x[width + 1:].reshape(width, width)) for x in found]

    def missed(tokens: np.ndarray) -> np.ndarray:
        """Tokens by which every domain misses its share; one below its limit misses nothing."""
        return np.where(limited, np.maximum(0, tokens @ excess), tokens @ excess)

    # The gradient of the squared misses moves a document's rate by its domain probabilities times one
    # number per domain. Weighting the squares by what documents within their bounds have in common makes
    # domains of any size converge alike. Of several step lengths the best is taken, as long as what it
    # gains outweighs the documents that it changes.
    (change, now, common), = tried([np.zeros(width)])
    charge = 1e-4 * now.sum()
    cost = change + missed(now) @ missed(now) / max(charge, 1e-300)
    for _ in range(most_steps):
        misses = missed(now)
        if np.abs(misses).max(initial=0) <= tolerance * now.sum():
            break
        moving = misses != 0
        slope = np.zeros(width)
        slope[moving] = np.linalg.solve((excess.T @ common @ excess + charge * np.eye(width))[np.ix_(moving, moving)], misses[moving])
        choices = [excess @ slope / 2 ** k for k in range(8)]
        results = tried(choices)
        costs = [x[0] + missed(x[1]) @ missed(x[1]) / charge for x in results]
        best = int(np.argmin(costs))
        if costs[best] >= cost:
            break
        mixture.steps.append(choices[best])
        cost, (_, now, common) = costs[best], results[best]
    return mixture, members


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], repeats: float = 1.0, at_most: Collection[str] = ()) -> DataFrame:
    """``docs`` with every row as often as its rate says; the fraction is drawn by a hash of the row.

    A rate of 2.3 gives two or three copies, the same ones each time. No row comes more than
    ``repeats`` times, rounded up. All columns are kept.
    """
    mixture, _ = fit_mixture(docs, labelled, targets, repeats, at_most)
    if not mixture.steps:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(mixture)

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(rates(shared.value.classifier.predict(texts)[1], shared.value.steps, repeats))

    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(rate(F.col("text")) + drawn).cast("int")
    (copy,) = with_field(docs, "copy")
    return docs.withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies))).select(*docs.columns)


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity marks: clean, toxic or poor."""
    return labels.select("doc_id", F.expr("case when quality = 0 then 'poor' when toxic = 1 then 'toxic' when quality = 1 then 'clean' end").alias("domain"))


#: Share of training tokens that each domain should have. Clean texts alone come to about one per
#: cent of each other domain, as no classifier is certain; lower targets would cost clean texts.
TARGETS = {"clean": 0.96, "toxic": 0.02, "poor": 0.02}


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, domain probabilities and sampling rate of every document for the target weights."""
    docs = table(spark, folder, "documents")
    mixture, members = fit_mixture(docs, label_domains(table(spark, folder, "labels")), TARGETS)
    domains, steps = mixture.classifier.domains, mixture.steps
    width = len(domains)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates(odds, steps))], ["doc_id", "n_tokens", "odds", "rate"])

    kind = dict(docs.dtypes)["doc_id"]
    rated = members.mapInArrow(rate, f"doc_id {kind}, n_tokens long, odds array<double>, rate double")
    names = F.array(*map(F.lit, domains)).cast("array<string>")
    return rated.select("doc_id", "n_tokens", F.map_from_arrays(names, "odds").alias("domains"), "rate")
