"""How differently the sources of a language use its terms.

Each source has a smoothed probability for every frequent term of its language, in units of
1e-9 and rounded down, so that all sums are exact. The distance of two sources is the sum of
absolute differences over all terms. Most terms are absent from most sources, so it is put
together from what costs little:

1. the distance if neither source had any term,
2. what each source's own terms change, taken per distinct probability,
3. a correction for terms that both have.

The corrections come from a frequent-pattern tree. A term is a row of its sources with their
probabilities, in source order; equal rows count once, with a multiplicity, and rows that start
alike share the nodes of their common path. A node is set against each of its ancestors once,
however many terms pass through it. Tasks get sorted rows and so hold one path of the tree at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table

UNIT = 1_000_000_000
SMOOTHING = 5
HELD_TERMS = 200_000

# A term is a longest run of ASCII letters and non-ASCII characters, A-Z lower-cased. In UTF-8 these are
# the bytes that stay; every other byte becomes a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of every term, added up per task so far as it holds them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = Counter(text.encode().translate(_TERM_BYTES).split())
                terms = held.setdefault((lang, source), {})
                total -= len(terms)
                for term, n in found.items():
                    old = terms.get(term)
                    terms[term] = (n, 1) if old is None else (old[0] + n, old[1] + 1)
                total += len(terms)
                if total > HELD_TERMS:
                    yield from rows(held)
                    held, total = {}, 0
        yield from rows(held)

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in held.items():
            size = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                 pa.array([n for n, _ in terms.values()], pa.int64()), pa.array([d for _, d in terms.values()], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _probability(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability of a term that occurs ``n`` times among ``total``, of ``terms`` different ones."""
    whole = lambda c: c.cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * whole(n + SMOOTHING), whole(total + SMOOTHING * terms))


def shared_corrections(rows: DataFrame) -> DataFrame:
    """(lang, source, item, value): for every two sources, with source < item, what terms that both have add.

    ``rows`` has lang, path and times: an array of (source, p, base), by source, and how many terms have it.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, lang, path, times = Counter(), None, [], []

        def close(depth: int) -> None:
            """Leave the nodes below ``depth``; each is complete now and meets its ancestors."""
            while len(path) > depth:
                source, p, base = path.pop()
                n = times.pop()
                if times:
                    times[-1] += n
                for other, q, other_base in path:
                    sums[lang, other, source] += n * (abs(p - q) - abs(p - other_base) - abs(q - base) + abs(base - other_base))

        for batch in batches:
            for next_lang, items, n in zip(*(c.to_pylist() for c in batch.columns)):
                nodes = [(i["source"], i["p"], i["base"]) for i in items]
                common = 0
                if next_lang == lang:
                    while common < min(len(path), len(nodes)) and path[common] == nodes[common]:
                        common += 1
                close(common)
                lang = next_lang
                path += nodes[common:]
                times += [0] * (len(nodes) - common)
                times[-1] += n
                if len(sums) > HELD_TERMS:
                    yield rows_of(sums)
                    sums.clear()
        close(0)
        yield rows_of(sums)

    def rows_of(sums: Counter) -> pa.RecordBatch:
        keys = list(sums)
        return pa.RecordBatch.from_arrays([*(pa.array([k[i] for k in keys], pa.string()) for i in range(3)), pa.array([sums[k] for k in keys], pa.int64())],
                                          ["lang", "source", "item", "value"])

    # Rows that start alike are neighbours in this order, and one language may fill many tasks.
    ordered = rows.select("lang", "path", "times").repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return ordered.mapInArrow(walk, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses most above average.

    ``docs`` needs lang, source and text; nulls count as ''. A language keeps the terms of at least
    ``least_docs`` of its documents. Returns lang, source, part, item, value and rank (from 1 for each
    source and part, greatest value first, then by item):

    * ``pair``: item is another source of the language, value the sum of absolute differences
      over all kept terms; every other source is listed, also where nothing was kept (0).
    * ``term``: item is a kept term that the source has and uses more than the language does, value
      the difference; the first ``top_terms`` are listed.

    Repeated rows count as often as they come. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Tasks have added up most of it, so all counts of a term may meet at once.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = saved(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("uses"))
                 .where(F.col("docs") >= least_docs).select("lang", "term", "lang_n", "uses"), "terms")
    uses = kept.select("lang", "term", "lang_n", F.inline("uses"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    base = _probability(none, F.col("total"), F.col("terms"))
    groups = saved(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")])
        .withColumn("base", F.when(F.col("terms") > 0, base).otherwise(none)), "groups")

    rated = saved(
        uses.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "base", _probability(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
            _probability(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")), "probabilities")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (rated.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms))

    others = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("item_base"))
    distance = lambda a, b: F.abs(F.col(a) - F.col(b))
    empty = groups.join(others, "lang").where("source <> item").select("lang", "source", "item", (F.col("terms") * distance("base", "item_base")).alias("value"))
    own = (rated.groupBy("lang", "source", "base", "p").agg(F.count("*").alias("times")).join(others, "lang").where("source <> item")
           .select("lang", "source", "item", (F.col("times") * (distance("p", "item_base") - distance("base", "item_base"))).alias("value")))
    paths = (rated.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "base"))).alias("path"))
             .groupBy("lang", "path").agg(F.count("*").alias("times")))
    shared = shared_corrections(saved(paths, "paths"))
    turned = lambda df: df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = (empty.union(own).union(turned(own)).union(shared).union(turned(shared))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best)))
    return pairs.union(terms)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the document sources of each language, and their most telling terms."""
    return divergence(table(spark, folder, "documents"))
