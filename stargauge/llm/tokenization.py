"""Exact byte-pair encoding by backtracking over longest token matches, and its decoding.

A vocabulary file in the ``tokenizers`` JSON format gives tokens and merges. One
Aho-Corasick scan of a word finds the tokens that start at each place. The encoder takes the
longest, goes on while neighbouring tokens are compatible, and steps back where they are not:
the only sequence of pairwise compatible tokens is the one that merging in rank order gives.
Decoding copies token texts out of one byte table through their offsets.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .storage import table

WORD_END = "\n"  # stands for the end-of-word suffix; no byte of a word is written as a line feed
CACHED_WORDS = 1 << 19


def byte_characters() -> list[str]:
    """The character that writes each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    out, spare = [], 256
    for b in range(256):
        out.append(chr(b if b in printable else spare))
        spare += b not in printable
    return out


class Decoder:
    """Turns token ids back to text through one byte table and its offsets."""

    def __init__(self, spec: dict):
        tokens = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        texts = [b""] * (1 + max(tokens.values()))
        for token, number in tokens.items():
            texts[number] = token.encode() + b" "
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.table = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of token ids: the tokens' own texts, one space between two."""
        ids = np.frombuffer(ids, "<u4")
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        shift = starts - np.concatenate(([0], np.cumsum(lengths)[:-1]))
        return self.table[np.arange(lengths.sum()) + np.repeat(shift, lengths)][:-1].tobytes()


class Encoder(Decoder):
    """Encodes texts to token ids and back. Built from the JSON text of a vocabulary whose words
    are lower-cased, split by a pattern without white space and closed by a suffix."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        super().__init__(spec)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        vocab = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        # What each token is merged from, and the rank of every merge.
        self.parts, self.ranks = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            a, b = vocab[left], vocab[right]
            self.ranks[a, b] = rank
            self.parts.setdefault(vocab[left + right], (a, b, rank))
        self.fits = {}
        self.automaton = ahocorasick.Automaton()
        for token, number in vocab.items():
            if self._reachable(number):
                form = token.removesuffix(self.suffix) + WORD_END if token.endswith(self.suffix) and token != self.suffix else token
                self.automaton.add_word(form[::-1], (number, len(form)))
        self.automaton.make_automaton()
        self.alphabet = byte_characters()
        self.cache = {}

    def _reachable(self, token: int) -> bool:
        """Whether merging a token's own text gives this token."""
        if token not in self.parts:
            return True
        a, b, _ = self.parts[token]
        return self._reachable(a) and self._reachable(b) and self._compatible(a, b, self.parts[token][2])

    def _compatible(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether two neighbouring tokens stay apart while both are merged from their bytes.

        The boundary lies between the last part of ``left`` and the first part of ``right``, which
        grow over time. A merge across it would happen once it ranks before the merges that make
        them grow; of equal ranks the leftmost goes first. Merges from rank ``before`` on are
        not looked at.
        """
        ends, starts = [(left, before)], [(right, before)]
        while ends[-1][0] in self.parts:
            _, b, rank = self.parts[ends[-1][0]]
            ends.append((b, rank))
        while starts[-1][0] in self.parts:
            a, _, rank = self.parts[starts[-1][0]]
            starts.append((a, rank))
        i, j = len(ends) - 1, len(starts) - 1
        while True:
            (a, grown_a), (b, grown_b) = ends[i], starts[j]
            rank = self.ranks.get((a, b))
            if rank is not None and rank < grown_a and (rank <= grown_b if j else rank < grown_b):
                return False
            if i == j == 0:
                return True
            if j == 0 or i and grown_a <= grown_b:
                i -= 1
            else:
                j -= 1

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given in byte characters without its suffix."""
        form = word + WORD_END
        size = len(form)
        at = [[] for _ in range(size)]
        for end, found in self.automaton.iter(form[::-1]):
            at[size - 1 - end].append(found)  # longest first
        out, tried, place, fits = [], [0], 0, self.fits
        dead = set()
        while place < size:
            options, k = at[place], tried[-1]
            while k < len(options):
                token, length = options[k]
                k += 1
                if place + length in dead:
                    continue
                if out:
                    pair = out[-1][0], token
                    good = fits.get(pair)
                    if good is None:
                        good = fits[pair] = self._compatible(*pair)
                    if not good:
                        continue
                tried[-1] = k
                out.append((token, length))
                tried.append(0)
                place += length
                break
            else:
                if not out:
                    raise ValueError(f"no tokens spell {word!r}")
                # Only one sequence of compatible tokens leads to a place, so none will pass this one.
                dead.add(place)
                tried.pop()
                place -= out.pop()[1]
        return [token for token, _ in out]

    def _word(self, piece: str) -> bytes:
        ids = np.array(self.encode_word("".join(map(self.alphabet.__getitem__, piece.encode()))), "<u4").tobytes()
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        if len(self.fits) >= 4 * CACHED_WORDS:
            self.fits.clear()
        if len(piece) < 100:
            self.cache[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian 32-bit numbers; none for null or empty."""
        if not text:
            return b""
        if self.special_pattern and "<" in text and (parts := self.special_pattern.split(text))[1:]:
            return b"".join(np.array([self.specials[p]], "<u4").tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # Letters are lowered one by one, so a capital sigma has one form everywhere.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known, word = self.cache.get, self._word
        return b"".join([known(p) or word(p) for p in self.pieces(text.lower())])


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, the ids as little-endian 32-bit numbers.

    ``vocabulary`` is the path of a vocabulary file that the driver can open. One row per
    input row; null and empty texts have no tokens.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)  # one per task, so that an idle Python process holds none
        for batch in batches:
            ids = [encoder.encode(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_documents(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the text that the ids stand for added as ``decoded``."""
    with open(vocabulary, encoding="utf-8") as f:
        definition = tokens.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(json.loads(definition.value))
        for batch in batches:
            texts = pa.array([decoder.decode(i.as_py()) for i in batch.column(1)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["doc_id", "ids", "decoded"])

    kind = dict(tokens.dtypes)["doc_id"]
    return tokens.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, decoded string")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizers`` is the folder of vocabulary files, by default that of ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_documents(encode_documents(table(spark, folder, "documents"), path), path)
    return decoded.selectExpr("doc_id", "cast(length(ids) / 4 as long) as n_tokens", "sha2(ids, 256) as ids_sha256",
                              "sha2(cast(decoded as binary), 256) as decoded_sha256")
