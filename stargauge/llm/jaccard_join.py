"""Exact Jaccard links between documents' word shingles, through several global token orders.

Two sets that reach the similarity share a token among the first few of each, under any
order of all tokens. Candidates must do so under two orders, both of which put frequent
tokens last; a bitmap bound and then the whole sets decide. Only components are asked for,
so documents already joined need no further comparison:

1. Documents with equal sets become one node.
2. Every node is compared with the smallest node of each of its prefix tokens.
3. What is not joined by then is compared with all other nodes of its prefix tokens, block by
   block, and only pairs that can still reach the similarity leave the task. Where there are many
   to a node, as among edited copies of one text, their nodes leave it as a crowd instead.
4. The whole sets of a crowd meet in memory, so its pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .partial_sums import summed_tables
from .storage import saved, table, with_field
from .words import mix, shingle_sets, small_batches

SKETCH_BITS = 20  # counters per order, as a power of two: 4 MB each, whatever the corpus
PARTS = 32  # pieces in which a counter table is added up
BITMAP_WORDS = 16
BLOCK_ROWS = 1024
BLOCK_TOKENS = 1 << 20  # in a block of whole sets
SET_COST = 256  # tokens that a set counts for besides its own, so that blocks of tiny sets stay small
PAIRS_PER_NODE = 4  # promising pairs of one prefix token, beyond which its nodes are a crowd
FILTER_BITS = 24


def _order_hash(tokens: np.ndarray, order: int) -> np.ndarray:
    return mix(tokens ^ np.uint64(0x51ED270B * (order + 1)))


def token_counts(docs: DataFrame, words: int) -> list[np.ndarray]:
    """Documents per token, counted in a table of hashed counters for each order."""

    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        sums = np.zeros((2, 1 << SKETCH_BITS), dtype=np.uint32)  # one task has no four billion documents
        for batch in small_batches(batches):
            add(sums, [found for _, found in shingle_sets(batch.column(0), words)])
        return {f"{order} {k}": part for order in range(2) for k, part in enumerate(np.split(sums[order], PARTS))}

    def add(sums: np.ndarray, sets: list[np.ndarray]) -> None:
        if sets:
            tokens = np.concatenate(sets)
            for order in range(2):
                slots = (_order_hash(tokens, order) >> np.uint64(64 - SKETCH_BITS)).astype(np.int32)
                found, n = np.unique(slots, return_counts=True)
                sums[order, found] += n.astype(np.uint32)

    found = summed_tables(docs.select("text"), count)
    empty = np.zeros((1 << SKETCH_BITS) // PARTS, dtype=np.int64)
    return [np.concatenate([found.get(f"{order} {k}", empty) for k in range(PARTS)]) for order in range(2)]


def _set_key(found: np.ndarray) -> int:
    """A 64-bit key that equal sets share, whatever order their tokens came in."""
    return int(mix(np.array([mix(found).sum(dtype=np.uint64) + np.uint64(len(found))]))[0].astype(np.int64))


def _parity_bitmap(found: np.ndarray) -> np.ndarray:
    """A token flips one bit, so two bitmaps differ in no more bits than their sets in tokens."""
    bits = np.bincount((found >> np.uint64(20)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS)
    return np.packbits((bits & 1).astype(np.uint8)).view("<i8")


def _lists(arrays: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, kind), *arrays]))


def features(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: a hash of its text, size and key of its set, prefix tokens under both orders, and a bitmap."""
    # As logarithms, counts of any size fit into 24 bits and keep their order.
    counts = docs.sparkSession.sparkContext.broadcast(
        [(np.log2(c + 1.0) * (1 << 18)).astype(np.uint32) for c in token_counts(docs, words)])

    def prefix(found: np.ndarray, order: int) -> np.ndarray:
        n = len(found)
        length = n - -(-percent * n // 100) + 1
        if length >= n:
            return found
        hashed = _order_hash(found, order)
        rank = counts.value[order][(hashed >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
        rank = (rank << np.uint64(40)) | (hashed & np.uint64((1 << 40) - 1))
        return found[np.argpartition(rank, length - 1)[:length]]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, nodes, tokens, others, bitmaps = [], [], [], [], []
            for _, found in shingle_sets(batch.column(1), words):
                sizes.append(len(found))
                nodes.append(_set_key(found))
                tokens.append(prefix(found, 0).astype(np.int64))
                others.append(prefix(found, 1).astype(np.uint32).view(np.int32))
                bitmaps.append(_parity_bitmap(found))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                _lists(tokens, np.int64), _lists(others, np.int32), _lists(bitmaps, np.int64),
            ], ["doc_id", "text_key", "n", "node", "tokens", "others", "bitmap"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        describe, "doc_id long, text_key long, n long, node long, tokens array<long>, others array<int>, bitmap array<long>")


def _may_link(n, m, percent: int):
    """Whether sets of ``n`` and ``m`` tokens can reach the similarity at all."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _difference_allowed(total, percent: int):
    """Tokens in which two sets of ``total`` tokens together may differ and reach the similarity."""
    return total - 2 * (-(-percent * total // (100 + percent)))


def verified(pairs: DataFrame, described: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The candidate pairs of nodes (a, b) that also share a token under the second order and
    reach the similarity, compared over their whole sets."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    short = saved(described.select("node", "doc_id", "n", "others", "bitmap").join(ends, "node", "left_semi")
                  .dropDuplicates(["node"]), "ends")
    a = short.select(F.col("node").alias("a"), F.col("n").alias("an"), F.col("others").alias("ao"), F.col("bitmap").alias("ab"))
    b = short.select(F.col("node").alias("b"), F.col("n").alias("bn"), F.col("others").alias("bo"), F.col("bitmap").alias("bb"))
    apart = F.aggregate(F.zip_with("ab", "bb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col("an") + F.col("bn")
    needed = F.expr(f"({percent} * (an + bn) + {99 + percent}) div {100 + percent}")
    close = saved(
        pairs.join(a, "a").join(b, "b")
        .where(F.arrays_overlap("ao", "bo") & (apart <= total - 2 * needed)).select("a", "b"), "pairs")

    ends = close.select(F.col("a").alias("node")).union(close.select(F.col("b").alias("node"))).distinct()
    wanted = short.join(ends, "node", "left_semi").select("node", "doc_id")
    sets = (whole_sets(_perhaps_among(docs, wanted), words).join(ends, "node", "left_semi").dropDuplicates(["node"]))
    sets = saved(sets, "sets")
    both = F.size(F.array_intersect("af", "bf"))
    return (
        close.join(sets.select(F.col("node").alias("a"), F.col("found").alias("af")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("found").alias("bf")), "b")
        .where(100 * both >= percent * (F.size("af") + F.size("bf") - both)).select("a", "b"))


def whole_sets(texts: DataFrame, words: int) -> DataFrame:
    """(node, found): each text's whole shingle set, under the key of the set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            sets = [found for _, found in shingle_sets(batch.column(0), words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(s) for s in sets], pa.int64()), _lists([s.astype(np.int64) for s in sets], np.int64)],
                ["node", "found"])

    return texts.select("text").mapInArrow(build, "node long, found array<long>")


def _perhaps_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Documents whose id may be among ``wanted``; the caller joins exactly afterwards.

    A bitmap of hashed ids, of fixed size, keeps most texts out of Python and the shuffle.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    packed = (wanted.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.select("doc_id", "text").join(F.broadcast(packed), F.bitmap_bucket_number(slot) == F.col("bucket"))
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select("doc_id", "text"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single groups, by the first column, of batches that are sorted by it."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for low, high in zip(cuts, cuts[1:]):
            if held and held[0].column(0)[0].as_py() != keys[low]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.concat_batches(held)


def _block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` under a ``cell`` for each two of the ``blocks`` that nodes of one ``key`` are dealt to."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("cell", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))))


def _promising(i: int, others: np.ndarray, n: np.ndarray, bitmap: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``others`` that sizes and bitmaps allow to reach the similarity with set ``i``."""
    fits = others[100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i])]
    apart = np.bitwise_count(bitmap[fits] ^ bitmap[i]).sum(axis=1)
    return fits[apart <= _difference_allowed(n[fits] + n[i], percent)]


def unsettled_pairs(lists: DataFrame, described: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes (a, b) of one prefix token that earlier links have not joined and may still link.

    ``lists`` has each token's nodes. A long list is split into blocks that meet two by two,
    and a task compares bitmaps and sizes in memory, so only promising pairs become rows. If they
    outnumber the nodes by far, each node of such a pair is paired with the smallest one, ``a``,
    instead, and ``crowded`` is true: any two nodes under one ``a`` may link.
    """
    labelled = lists.join(joined, "node", "left").select(
        "token", "node", "n", F.coalesce("component", "node").alias("component"))
    mixed = (labelled.groupBy("token").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("size > 2 and low <> high").select("token", F.ceil(F.col("size") / BLOCK_ROWS).alias("blocks")))
    cells = _block_pairs(
        labelled.join(mixed, "token").join(described.select("node", "bitmap").dropDuplicates(["node"]), "node"), "token",
    ).select("cell", "node", "n", "component", "bitmap")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = {False: [], True: []}, 0
        for group in _groups(batches):
            node, n, component = (group.column(i).to_numpy() for i in (1, 2, 3))
            labels, counts = np.unique(component, return_counts=True)
            if len(labels) < 2:
                continue
            bitmap = group.column(4).flatten().to_numpy().view(np.uint64).reshape(len(node), BITMAP_WORDS)
            done = np.zeros(len(node), dtype=bool)
            pairs = []
            for i in np.flatnonzero(component != labels[counts.argmax()]).tolist():
                fits = _promising(i, np.flatnonzero((component != component[i]) & ~done), n, bitmap, percent)
                pairs.append(np.stack([np.full(len(fits), i), fits]))
                done[i] = True
            pairs = np.sort(node[np.concatenate(pairs, axis=1)], axis=0)
            crowded = pairs.shape[1] > PAIRS_PER_NODE * len(node)
            if crowded:
                members = np.unique(pairs)
                pairs = np.stack([np.full(len(members) - 1, members[0]), members[1:]])
            found[crowded].append(pairs)
            rows += pairs.shape[1]
            if rows > 100_000:
                yield from distinct(found)
                found, rows = {False: [], True: []}, 0
        yield from distinct(found)

    def distinct(found: dict[bool, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for crowded, pairs in found.items():
            if pairs:
                a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), crowded))], ["a", "b", "crowded"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(meet, "a long, b long, crowded boolean").distinct()


def crowd_links(crowds: DataFrame, described: DataFrame, joined: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all nodes of a crowd which reach the similarity, directly or through others.

    ``crowds`` has the nodes ``b`` of each crowd under its smallest node ``a``. Every two nodes of a
    crowd that neither ``joined`` nor a link found before has joined are compared over their whole
    sets. Only links that join something new become rows, fewer than a crowd has nodes. A crowd too
    large for one task is split into blocks that meet two by two.
    """
    members = crowds.select(F.col("a").alias("crowd"), F.explode(F.array("a", "b")).alias("node"))
    members = saved(
        described.select("node", "doc_id", "n").join(members, "node").dropDuplicates(["crowd", "node"])
        .join(joined, "node", "left").select("node", "doc_id", "n", "crowd", F.coalesce("component", "node").alias("component")), "crowds")
    blocks = members.groupBy("crowd").agg(F.ceil(F.sum(F.col("n") + SET_COST) / BLOCK_TOKENS).alias("blocks"))
    sets = (whole_sets(_perhaps_among(docs, members), words).dropDuplicates(["node"])
            .join(members.join(blocks, "crowd"), "node"))
    cells = _block_pairs(sets, "crowd").select("cell", "node", "component", "found")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            node, label = group.column(1).to_numpy(), group.column(2).to_numpy().copy()
            n = group.column(3).value_lengths().to_numpy().astype(np.int64)
            starts = np.cumsum(n) - n
            found = group.column(3).flatten().to_numpy().view(np.uint64)
            bitmap = np.stack([_parity_bitmap(s) for s in np.split(found, starts[1:])]).view(np.uint64)
            known, tokens = np.unique(found, return_inverse=True)
            own = np.zeros(len(known), dtype=bool)
            a, b = [], []
            for i in range(len(node)):
                fits = _promising(i, np.flatnonzero(label != label[i]), n, bitmap, percent)
                mine = tokens[starts[i]:starts[i] + n[i]]
                own[mine] = True
                for j in fits.tolist():
                    if label[j] != label[i]:
                        both = np.count_nonzero(own[tokens[starts[j]:starts[j] + n[j]]])
                        if 100 * both >= percent * (n[i] + n[j] - both):
                            a.append(node[i])
                            b.append(node[j])
                            label[label == label[j]] = label[i]
                own[mine] = False
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles`` (size of its set of ``words``-word shingles) and
    ``component_id``, the smallest doc_id reachable by links, its own included. A text of fewer
    words is one shingle; a null, empty or blank text has none and links with nothing.
    Repeated rows come back repeated; a null doc_id takes part and never names a component.
    """
    return _components_of_texts(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def _components_of_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The components with a hash of each row's text and a key of its component, which tell apart
    rows that share a doc_id and components that share their smallest one."""
    described = saved(features(docs, words, percent), "shingles")
    postings = described.select("node", "n", F.explode("tokens").alias("token"))
    heads = (postings.groupBy("token").agg(F.min(F.struct("node", "n")).alias("head"), F.max("node").alias("last"))
             .where("head.node <> last").select("token", "head"))
    lists = saved(postings.join(heads, "token").select("token", "node", "n", "head").distinct(), "lists")

    first = (lists.where(F.col("node") != F.col("head.node")).where(_may_link(F.col("n"), F.col("head.n"), percent))
             .select(F.col("head.node").alias("a"), F.col("node").alias("b")).distinct())
    links = saved(verified(saved(first, "pairs"), described, docs, words, percent), "links")
    joined = components(links)
    rest = unsettled_pairs(lists, described, joined, percent)
    rest = saved(rest.join(first.withColumn("crowded", F.lit(False)), ["a", "b", "crowded"], "left_anti"), "pairs")
    links = (links.union(verified(rest.where("not crowded").select("a", "b"), described, docs, words, percent))
             .union(crowd_links(rest.where("crowded"), described, joined, docs, words, percent)))

    ids = described.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("low"))
    named = saved(ids.join(components(links), "node", "left").select("node", "low", F.coalesce("component", "node").alias("component")), "named")
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select("node", "component", "component_id")
    return described.select("doc_id", "text_key", "n", "node").join(named, "node", "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"), "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each component of near duplicates, the one of smallest doc_id.

    Rows that repeat both id and text leave one; texts without words and rows without an id all
    stay. All columns are kept.
    """
    found = saved(_components_of_texts(docs, words, percent), "components")
    again = saved(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    # Far fewer documents go than stay, so the join takes the ids that go.
    gone = found.where("doc_id <> component_id")
    out = docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti")
    if not again.isEmpty():
        # Texts that share an id may belong to different components, so each is judged by itself.
        several = found.join(again, "doc_id", "left_semi").where("n_shingles > 0")
        first = several.where("doc_id = component_id").groupBy("component").agg(F.min("text_key").alias("first"))
        gone = several.join(first, "component", "left").where("doc_id <> component_id or text_key <> first").select("doc_id", "text_key").distinct()
        (key,) = with_field(docs, "text_key")
        texts = docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn(key, F.xxhash64("text"))
        texts = texts.join(gone.withColumnRenamed("text_key", key), ["doc_id", key], "left_anti").drop(key)
        out = out.join(again, "doc_id", "left_anti").unionByName(texts)
    return out.select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents of which nine tenths of three-word shingles agree."""
    return jaccard_components(table(spark, folder, "documents"), words=3, percent=90)
