"""Which tokens of two tokenizers cover the same text, and how often they go together.

Both tokenizers cut the same bytes, so their tokens are compared by where they end. Most
stretches are one to one: there both lists of ends are equal at some shift between their
indexes, and growing steps find in a few comparisons how far that goes. Where it breaks, the
tokens are walked through one by one until both sides end together; the shift is then a new one.

Every overlap of two tokens is a link. The links of a text are kept as one byte each, which
says whose next token comes after it: ``FIRST``, ``SECOND``, or both, which closes a group.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from .storage import most_frequent, saved, table, with_field
from .tokenization import byte_characters
from .words import row_spans, small_batches, text_bytes

FIRST, SECOND, BOTH = 1, 2, 3
TOKENS = 1 << 16  # ids are below this
FREQUENT_PAIRS = 1 << 20  # at most so many counts does every task hold; rarer pairs meet theirs in a join

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """A byte-level vocabulary in the ``tokenizers`` JSON format; ids rank its merges."""

    def __init__(self, definition: bytes):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        spec = json.loads(definition)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in spec["model"]["vocab"].items() if token not in special}
        self.texts = [b""] * (1 + max(ranks.values()))
        for token, number in ranks.items():
            self.texts[number] = token
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A sentencepiece model; it puts a space before a text by itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        self.texts = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def align(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The links between tokens that end at ``first`` and at ``second``, both rising to the same last end."""
    size = len(first)
    a, b = first.astype(np.int64).tobytes(), second.astype(np.int64).tobytes()
    ends, others, links = first.tolist(), second.tolist(), bytearray()
    i = j = 0
    while i < size:
        start, step = i, 1
        while i < size and a[8 * i:8 * (i + step)] == b[8 * j:8 * (j + step)]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1 and i < size:
            step //= 2
            if a[8 * i:8 * (i + step)] == b[8 * j:8 * (j + step)]:
                i, j = i + step, j + step
        i = min(i, size)
        links += b"\x03" * (i - start)
        if i < size:
            x, y = ends[i], others[j]
            while x != y:
                if x < y:
                    links.append(FIRST)
                    i += 1
                    x = ends[i]
                else:
                    links.append(SECOND)
                    j += 1
                    y = others[j]
            links.append(BOTH)
            i, j = i + 1, j + 1
    return np.frombuffer(bytes(links), np.uint8)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, describe: Callable[[Linked], list[str]] | None = None) -> DataFrame:
    """Tokens of every text under both tokenizers, and their links.

    The arguments are paths that the driver can open. Returns one row per input row: doc_id,
    ``first`` and ``second`` (token ids) and ``links`` (see the module notes). Both sides encode the
    text after one space. Null and empty texts, and those that a tokenizer does not
    give back byte for byte, have no tokens. Special tokens in a text are plain text.
    ``describe`` may turn the links of some rows into a text for each, which is added as ``groups``.
    """
    files = []
    for path in (byte_vocabulary, piece_model):
        with open(path, "rb") as f:
            files.append(f.read())
    files = docs.sparkSession.sparkContext.broadcast(files)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteTokenizer(files.value[0]), PieceTokenizer(files.value[1])
        lengths = [np.array([len(t) for t in side.texts]) for side in sides]
        for batch in small_batches(batches):
            offsets, _ = text_bytes(batch.column(1))
            for low, high in row_spans(offsets):
                part = batch.slice(low, high - low)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [side.encode(texts) for side in sides]
                for k, text in enumerate(texts):
                    # Tokens of bytes always give the text back; pieces may not.
                    if not text or b"".join(map(sides[1].texts.__getitem__, ids[1][k])) != b" " + text.encode():
                        ids[0][k] = ids[1][k] = []
                flat = [np.fromiter(chain.from_iterable(found), np.int32) for found in ids]
                links = align(*(np.cumsum(size[tokens]) for size, tokens in zip(lengths, flat)))
                # A text's links end where as many of its first side's tokens have passed.
                passed = np.concatenate(([0], np.cumsum(links & FIRST)))
                bounds = [np.cumsum([0, *map(len, found)]).astype(np.int32) for found in ids]
                cuts = np.searchsorted(passed, bounds[0])
                columns = [*(pa.ListArray.from_arrays(b, f) for b, f in zip(bounds, flat)),
                           pa.array([links[x:y].tobytes() for x, y in zip(cuts, cuts[1:])], pa.binary())]
                more = [pa.array(describe(Linked(*columns)), pa.string())] if describe else []
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, *more], ["doc_id", "first", "second", "links", "groups"][:4 + len(more)])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, first array<int>, second array<int>, links binary" + (", groups string" if describe else "")
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


@cache
def _numerals(mark: str) -> np.ndarray:
    """Every token id as text with ``mark`` after it."""
    return np.array([f"{i}{mark}" for i in range(TOKENS)], object)


class Linked:
    """Tokens and links of the rows of a batch, one after another; ``a`` and ``b`` are the linked tokens' places."""

    def __init__(self, first: pa.Array, second: pa.Array, links: pa.Array):
        self.first, self.second = (x.flatten().to_numpy() for x in (first, second))
        self.sizes = [x.value_lengths().to_numpy() for x in (first, second)]
        texts = links.to_pylist()
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.steps = np.frombuffer(b"".join(texts), np.uint8)
        self.a, self.b = (np.cumsum(moves) - moves for moves in ((self.steps & FIRST).astype(np.int64), (self.steps >> 1).astype(np.int64)))
        self.closes = self.steps == BOTH

    def pairs(self) -> np.ndarray:
        """The token ids of every link as one number."""
        return (self.first[self.a].astype(np.int64) << 32) | self.second[self.b]

    def per_row(self, values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values)))[self.bounds])

    def groups(self) -> list[str]:
        """Each row's groups as ``a1,a2|b1;a3|b2,b3``: the smallest runs of tokens that cover the same text."""
        ends = [np.flatnonzero(np.bincount(at[self.closes], minlength=len(ids))) + 1 for at, ids in ((self.a, self.first), (self.b, self.second))]
        words = np.empty(len(self.first) + len(self.second), object)
        for ids, own, others, mark in ((self.first, ends[0], np.concatenate(([0], ends[1])), "|"), (self.second, ends[1], ends[0], ";")):
            place = np.arange(len(ids))
            at = place + others[np.searchsorted(own, place, side="right")] if len(ids) else place
            words[at] = _numerals(",")[ids]
            words[at[own - 1]] = _numerals(mark)[ids[own - 1]]
        bounds = np.cumsum([0, *(self.sizes[0] + self.sizes[1])]).tolist()
        return ["".join(words[x:y].tolist())[:-1] for x, y in zip(bounds, bounds[1:])]


def _short_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few hundred thousand links at a time; links are the last column."""
    for batch in batches:
        ends = np.cumsum([0, *pc.binary_length(batch.columns[-1]).to_pylist()])
        for low, high in row_spans(ends):
            yield batch.slice(low, high - low)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, second, n, best): links of each pair of token ids over all rows; ``best`` marks the most
    frequent pairs of a second token, ties included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _short_batches(batches):
            pairs, n = np.unique(Linked(*batch.columns).pairs(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = saved(aligned.select("first", "second", "links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                   .withColumn("second", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))), "pairs")
    # One row per token of a vocabulary, so its size is bounded.
    most = F.broadcast(counts.groupBy("second").agg(F.max("n").alias("most")))
    return counts.join(most, "second").select("pair", "second", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """How usual the links of every row of ``aligned`` (from ``align_tokens``) are among all rows.

    The tokens and links give way to n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair is
    the most frequent one of its second token, ties included) and count_sum (sum of the counts of the
    links' pairs). Other columns stay. Rows without tokens have zeros.
    """
    inputs = ["first", "second", "links"]
    others = [c for c in aligned.columns if c not in inputs]
    (row,) = with_field(aligned, "row")
    aligned = saved(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned")
    counts = saved(pair_counts(aligned), "pair-counts")
    usual = most_frequent(counts, FREQUENT_PAIRS).select("pair", "n", "best").toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([usual[c].to_numpy() for c in ("pair", "n", "best")])
    sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in _short_batches(batches):
            links = Linked(*batch.columns[-3:])
            pairs = links.pairs()
            at = np.searchsorted(known, pairs)
            found = at < len(known)
            found[found] = known[at[found]] == pairs[found]
            at = at[found]
            count, top = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
            count[found], top[found] = n[at], best[at]
            left = np.concatenate(([0], np.cumsum(~found)))[links.bounds].astype(np.int32)
            values = (*links.sizes, links.per_row(links.closes), np.diff(links.bounds), links.per_row(top), links.per_row(count))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], *(pa.array(x.astype(np.int64)) for x in values), pa.ListArray.from_arrays(left, pairs[~found])],
                [*others, row, *sums, "rare"])

    kept = aligned.select(*others, row)
    schema = StructType([*kept.schema.fields, *(StructField(c, LongType()) for c in sums), StructField("rare", ArrayType(LongType()))])
    weighed = saved(aligned.select(*others, row, *inputs).mapInArrow(weigh, schema), "weighed")
    rare = (weighed.select(row, F.explode("rare").alias("pair")).join(counts, "pair").groupBy(row)
            .agg(F.count_if("best").alias("rare_best"), F.sum("n").alias("rare_sum")))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return weighed.join(rare, row, "left").select(*others, *sums[:4], added("n_best", "rare_best"), added("count_sum", "rare_sum"))


def _digests(links: Linked) -> list[str]:
    return [text and hashlib.sha256(text.encode()).hexdigest() for text in links.groups()]


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document.

    ``tokenizers`` is the folder of vocabulary files, by default that of ``TOKENIZER_DIR``.
    """
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    weighed = weigh_links(align_tokens(table(spark, folder, "documents"), *files, _digests).withColumnRenamed("groups", "groups_sha256"))
    return weighed.select("doc_id", *[c for c in weighed.columns if c.startswith("n_")], "count_sum", "groups_sha256")
