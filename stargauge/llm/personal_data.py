"""Personal data in texts: what its form gives away, and what its surroundings do.

E-mail addresses, IP addresses, card numbers and international phone numbers have a form of
their own. They are the seeds from which other identifiers are found:

1. The two words before a seed are a pattern. Numbers, codes and addresses of no known form
   are candidates, and every text says which of them follow which patterns.
2. A pattern is as good as the share of trusted identifiers among the different things that
   follow it, plain words included. A candidate is as good as the best pattern before it. Both
   are worked out in turns, so a pattern can also rest on what earlier turns found.
3. Candidates after good patterns are reported, as being like the seeds of their pattern.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved, table, with_field
from .words import Words, mix, scan_words, text_bytes

KINDS = ("email", "ip", "card", "phone")
CANDIDATE = len(KINDS)
FILTER_BITS = 22  # patterns are first looked up in a table of this size, then joined exactly

_LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(rb"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*+")
# A match can only begin where a run of digits does, so a long run is read once.
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(rb"(?<![0-9A-Za-z])\(?[0-9][0-9()./ -]{5,}[0-9](?![0-9A-Za-z])")
_CODE = re.compile(rb"(?<![0-9A-Za-z])[A-Z]{1,4}-?[0-9]{5,}+(?![0-9A-Za-z])")
_DIGITS = re.compile(rb"[^0-9]+")


def _passes_luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def find_identifiers(text: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) by start: seeds of ``KINDS``, which may overlap, and candidates that overlap nothing."""
    seeds, others, low, at = [], [], 0, text.find(b"@")
    while at >= 0:
        host, name = _HOST.match(text, at + 1), text[low:at]
        size = len(name) - len(name.rstrip(_LOCAL))
        low = at + 1
        if host and size:
            (seeds if host[1] else others).append((at - size, host.end(), 0 if host[1] else CANDIDATE))
            low = host.end() if host[1] else low
        at = text.find(b"@", low)
    for m in _IP.finditer(text):
        if all(len(part) < 4 and int(part or b"0") < 256 for part in (p.lstrip(b"0") for p in m[0].split(b"."))):
            seeds.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 13 and 14 <= len(digits := _DIGITS.sub(b"", m[0])) <= 19 and _passes_luhn(digits):
            seeds.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGITS.sub(b"", m[0])) <= 15:
            seeds.append((*m.span(), 3))
    others += [(*m.span(), CANDIDATE) for m in _NUMBER.finditer(text) if 7 <= len(_DIGITS.sub(b"", m[0])) <= 19]
    others += [(*m.span(), CANDIDATE) for m in _CODE.finditer(text)]
    found, reach = [], 0
    for span in sorted(seeds + others, key=lambda s: (s[0], s[2], s[1])):
        if span[2] != CANDIDATE:
            while found and found[-1][2] == CANDIDATE and found[-1][1] > span[0]:
                found.pop()
        elif span[0] < reach:
            continue
        found.append(span)
        reach = max(reach, span[1])
    return found


def _patterns(words: Words) -> np.ndarray:
    """A hash of the two words before each word of its text."""
    one, two = np.zeros(len(words.hashes), np.uint64), np.zeros(len(words.hashes), np.uint64)
    one[1:], two[2:] = words.hashes[:-1], words.hashes[:-2]
    firsts = words.edges[:-1][words.edges[:-1] < words.edges[1:]]
    one[firsts] = two[firsts] = 0
    seconds = firsts[firsts + 1 < len(two)] + 1
    two[seconds] = 0
    return mix(one * np.uint64(3) + mix(two)).view(np.int64)


def _found(texts: pa.Array) -> Iterator[tuple[Words, int, list[tuple[int, int, int]], bytes, np.ndarray]]:
    """For every text: the words of its stretch, its row there, its identifiers, its bytes, and the word each identifier begins in."""
    offsets, raw = text_bytes(texts)
    for words in scan_words(texts):
        low = offsets[words.first]
        for row in range(words.rows):
            start = offsets[words.first + row] - low
            text = raw[offsets[words.first + row]:offsets[words.first + row + 1]].tobytes()
            spans = find_identifiers(text)
            yield words, row, spans, text, np.searchsorted(words.ends, np.array([s[0] for s in spans], np.int64) + start, side="right")


def identifiers(docs: DataFrame) -> DataFrame:
    """Every row's doc_id and ``found``: an array of start, end, kind (place in ``KINDS``, or one more
    for a candidate), pattern and instance. Positions count characters from 0, end exclusive."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, last = [], [], None
            for words, _, spans, text, places in _found(batch.column(1)):
                sizes.append(len(spans))
                if not spans:
                    continue
                if words is not last:
                    patterns, last = _patterns(words), words
                # Characters before a byte: bytes before it that do not continue one.
                before = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
                rows += [(before[a], before[b], kind, patterns[place], hash_of(text[a:b])) for (a, b, kind), place in zip(spans, places)]
            columns = list(zip(*rows)) or [()] * 5
            found = pa.StructArray.from_arrays([pa.array(np.array(c, np.int64)) for c in columns], ["start", "end", "kind", "pattern", "instance"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32), found)], ["doc_id", "found"])

    def hash_of(text: bytes) -> int:
        """The same for one identifier however it is spaced and punctuated."""
        plain = re.sub(rb"[^a-z0-9@]+", b"", text.lower())
        return int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "little", signed=True)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, found array<struct<start:long,end:long,kind:long,pattern:long,instance:long>>")


def plain_followers(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, plain): how many different words that begin no identifier follow each of ``patterns`` anywhere.

    ``patterns`` has pattern and ``bearable``, the number from which on it makes no difference how many
    more there are. Tasks name no more than that for a pattern, so the count of a poor one may be too low.
    """
    slot = F.shiftrightunsigned("pattern", 64 - FILTER_BITS)
    table_ = patterns.groupBy(slot.alias("slot")).agg(F.max(F.least("bearable", F.lit((1 << 31) - 1))).cast("int").alias("most")).toArrow()
    most = np.zeros(1 << FILTER_BITS, np.int32)
    most[table_["slot"].to_numpy()] = table_["most"].to_numpy()
    sought = docs.sparkSession.sparkContext.broadcast(most)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, last = [np.zeros((2, 0), np.int64)], None
            for words, _, _, _, places in _found(batch.column(0)):
                if words is not last:
                    if last is not None:
                        pairs.append(np.stack((patterns[plain], last.hashes.view(np.int64)[plain])))
                    patterns, last = _patterns(words), words
                    plain = sought.value[_slots(patterns)] > 0
                plain[places] = False
            if last is not None:
                pairs.append(np.stack((patterns[plain], last.hashes.view(np.int64)[plain])))
            both = np.unique(np.concatenate(pairs, axis=1), axis=1)
            place = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
            both = both[:, place < sought.value[_slots(both[0])]]
            yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["pattern", "word"])

    return docs.select("text").mapInArrow(follow, "pattern long, word long").distinct().groupBy("pattern").agg(F.count("*").alias("plain"))


def _slots(patterns: np.ndarray) -> np.ndarray:
    return (patterns.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def good_patterns(docs: DataFrame, found: DataFrame, least: int = 3, share: float = 0.6, turns: int = 3) -> DataFrame:
    """(pattern, like): patterns of which at least ``share`` of the followers are trusted identifiers.

    ``found`` has a row for every identifier. A pattern needs ``least`` different ones; copies of a text
    add nothing. ``like`` is the kind of the seeds it rests on.
    """
    edges = found.groupBy("pattern", "instance").agg(F.min("kind").alias("kind"))
    common = edges.groupBy("pattern").agg(F.count("*").alias("size")).where(F.col("size") >= least)
    edges = saved(edges.join(common, "pattern"), "edges")
    # With this many plain followers, a pattern is poor even if all its identifiers are trusted.
    bearable = (F.floor(F.col("size") * (1 / share - 1)) + 1).alias("bearable")
    patterns = saved(edges.select("pattern", "size", bearable).distinct(), "patterns")
    sizes = saved(patterns.join(plain_followers(docs, patterns), "pattern", "left").select(
        "pattern", (F.col("size") + F.coalesce("plain", F.lit(0)) + 1).alias("followers")), "followers")
    seeds = edges.where(F.col("kind") < CANDIDATE).groupBy("instance").agg(F.min("kind").alias("like")).withColumn("trust", F.lit(1.0))
    trusted = seeds
    for turn in range(turns):
        rated = saved(
            edges.join(trusted, "instance").groupBy("pattern").agg(F.sum("trust").alias("sum"), F.max(F.struct("trust", -F.col("like"))).alias("best"), F.count("*").alias("known"))
            .join(sizes, "pattern").select("pattern", (-F.col("best.col2")).alias("like"), "known", (F.col("sum") / F.col("followers")).alias("share")), "rated")
        good = rated.where((F.col("share") >= share) & (F.col("known") >= least))
        discovered = (edges.join(good, "pattern").join(seeds.select("instance"), "instance", "left_anti").groupBy("instance")
                      .agg(F.max(F.struct("share", "like")).alias("best")).select("instance", "best.like", F.col("best.share").alias("trust")))
        trusted = seeds.unionByName(discovered)
    return good.select("pattern", "like")


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of every row: an array of start, rank, kind and end, by start and then rank.

    ``docs`` needs ``doc_id`` and ``text``. Seeds have the kinds ``KINDS``; what was found by its
    surroundings has the kind of the seeds it resembles with ``_like`` after it. Null and empty texts
    have no spans, repeated rows come back repeated.
    """
    (row,) = with_field(docs.select("doc_id"), "row")
    rows = saved(identifiers(docs).withColumn(row, F.monotonically_increasing_id()), "identifiers")
    single = rows.select(row, F.inline("found"))
    good = saved(good_patterns(docs, single), "good-patterns")
    names = F.array(*[F.lit(k) for k in (*KINDS, *(k + "_like" for k in KINDS))])
    span = lambda s, rank: F.struct(s["start"].alias("start"), rank.cast("int").alias("rank"), F.get(names, rank.cast("int")).alias("kind"), s["end"].alias("end"))
    more = (single.where(F.col("kind") == CANDIDATE).join(good, "pattern")
            .groupBy(row).agg(F.collect_list(span(F.struct("start", "end"), F.col("like") + len(KINDS))).alias("more")))
    seeds = F.transform(F.filter("found", lambda s: s["kind"] < CANDIDATE), lambda s: span(s, s["kind"]))
    every = F.when(F.col("more").isNull(), seeds).otherwise(F.concat(seeds, "more"))
    return rows.join(more, row, "left").select("doc_id", F.sort_array(every).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    spans = personal_spans(table(spark, folder, "documents"))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)
    seeds = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    return spans.select("doc_id", *map(count, KINDS), F.sha2(listed(seeds).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
