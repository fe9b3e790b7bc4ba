"""Credentials in texts, found with Spark's own functions alone.

Strong findings speak for themselves: an assigned password or key, an access identifier, a long
hexadecimal string. Weak ones (a user or client name, a bare key-like string, an address) are
reported only when the parts that make them useful stand close by: within one scope of
``SCOPE`` characters a secret needs an identifier, an identifier a secret, and an address both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table, with_field

SCOPE = 200

STRONG = ("assign", "access", "hex")

# kind, the part it plays, pattern, group whose length counts, least length of that group
PATTERNS = [
    ("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "identifier", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", "secret", r"[0-9a-f]+", 0, 24),
    ("name", "identifier", r"""(?i)(user_?name|user_?id|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 2, 3),
    ("key", "secret", r"[A-Za-z0-9+/]{40,}={0,2}", 0, 40),
    ("address", "endpoint", r"""https?://[^\x20\x09-\x0D"'<>]+""", 0, 10),
]


def _steps(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Each match as the text before it since the last one, its own length, and whether it counts.

    Splitting at a pattern and extracting it walk over the same matches.
    """
    # Runs that are too short never count, so the scan need not stop at every one of them.
    pattern = pattern.removesuffix("+") + f"{{{least},}}" if kind == "hex" else pattern
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), measured.alias("value"))
    counts = lambda p: F.length(p["value"]) >= least
    if kind == "key":  # long plain words and paths are no keys
        counts = lambda p: (F.length(p["value"]) >= least) & p["value"].rlike("[0-9]") & p["value"].rlike("[A-Z]")
    steps = F.transform(F.filter(pieces, lambda p: p["match"].isNotNull()), lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("size"), counts(p).alias("counts")))
    return F.when(F.size(found) > 0, steps)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Every reported span of every text that has one.

    ``docs`` needs ``doc_id`` and ``text``. Returns doc_id, text_hash (``xxhash64`` of the text, which
    with doc_id names a document; repeated rows are one), and spans: an array of start, rank,
    kind and end, by start and then in the order of ``PATTERNS``. Positions count characters
    from 0, end exclusive. Null and empty texts have no spans.
    """
    steps = F.flatten(F.filter(F.array(*[
        _steps(F.col("text"), kind, pattern, group, least) for kind, _, pattern, group, least in PATTERNS
    ]), lambda a: a.isNotNull()))
    found = saved(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), steps.alias("steps")).where(F.size("steps") > 0), "matches")
    rows = found.dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", F.inline("steps"))
    reach = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    rank = F.array_position(F.array(*[F.lit(p[0]) for p in PATTERNS]), F.col("kind")).cast("int")
    part = F.element_at(F.array(*[F.lit(p[1]) for p in PATTERNS]), F.col("rank"))
    spans = saved(
        rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(reach)).where("counts")
        .withColumn("start", F.col("end") - F.col("size")).withColumn("rank", rank)
        .select("doc_id", "text_hash", "start", "rank", "kind", "end", part.alias("part")), "spans")

    strong = F.col("kind").isin(*STRONG)
    added = _with_complements(spans.where(~strong), spans)
    fields = ("start", "rank", "kind", "end")
    return (spans.where(strong).select("doc_id", "text_hash", *fields).union(added.select("doc_id", "text_hash", *fields))
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("spans")))


def _with_complements(weak: DataFrame, spans: DataFrame) -> DataFrame:
    """Weak spans whose scope holds their missing parts and that no strong span covers.

    Spans meet by the stretches of text they touch, so a long text costs no more per character.
    """
    key = ("doc_id", "text_hash")
    near = spans.select(*[F.col(k).alias("near_" + k) for k in key], F.col("start").alias("low"), F.col("end").alias("high"),
                        F.col("part").alias("near_part"), F.col("kind").isin(*STRONG).alias("strong"),
                        F.explode(F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE))).alias("near_stretch"))
    sought = weak.withColumn("stretch", F.explode(F.sequence(
        F.floor((F.greatest(F.col("start") - SCOPE, F.lit(0))) / SCOPE), F.floor((F.col("end") + SCOPE) / SCOPE))))
    met = sought.join(near, F.col("doc_id").eqNullSafe(F.col("near_doc_id")) & (F.col("text_hash") == F.col("near_text_hash"))
                      & (F.col("stretch") == F.col("near_stretch"))
                      & (F.col("low") < F.col("end") + SCOPE) & (F.col("high") > F.col("start") - SCOPE))
    has = lambda name: F.bool_or(F.col("near_part") == name)
    covered = F.bool_or(F.col("strong") & (F.col("low") < F.col("end")) & (F.col("high") > F.col("start")))
    flags = met.groupBy(*key, "start", "rank", "kind", "end", "part").agg(
        has("secret").alias("secret"), has("identifier").alias("identifier"), covered.alias("covered"))
    return flags.where("not covered and (secret or part = 'secret') and (identifier or part = 'identifier')")


def redact_secrets(docs: DataFrame, marker: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span replaced by ``marker``; other columns stay as they are.

    An ``n_chars`` column is brought up to date for changed texts.
    """
    own, hashed, found = with_field(docs, "id", "hash", "spans")
    spans = secret_spans(docs).toDF(own, hashed, found)
    # Text before, between and after the spans; where spans overlap, nothing lies between.
    all_, size = F.col(found), F.size(found)
    between = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.when(i == 0, 0).otherwise(F.array_max(F.transform(F.slice(all_, 1, F.greatest(i, F.lit(1))), lambda s: s["end"]))).alias("low"),
        F.when(i == size, F.length("text")).otherwise(F.get(all_, i)["start"]).alias("high")))
    kept = F.filter(between, lambda p: p["high"] >= p["low"])
    clean = F.array_join(F.transform(kept, lambda p: F.substring(
        F.col("text"), (p["low"] + 1).cast("int"), (p["high"] - p["low"]).cast("int"))), marker)
    changed = F.col(found).isNotNull()
    out = docs.join(spans, docs["doc_id"].eqNullSafe(F.col(own)) & (F.xxhash64(docs["text"]) == F.col(hashed)), "left")
    out = out.withColumn("text", F.when(changed, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = secret_spans(docs).withColumnRenamed("doc_id", "_id").withColumnRenamed("text_hash", "_hash")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(
        spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    every = F.coalesce("spans", F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>"))
    base = F.filter(every, lambda s: s["kind"].isin(*STRONG))
    count = lambda kind: F.size(F.filter(every, lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)
    return rows.select("doc_id", *map(count, STRONG), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(every).alias("spans"))
