"""Text jobs on small made-up documents, against brute force, round trips and held-out rows."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stargauge.llm import (fingerprints, jaccard_join, language_model, languages, mixing, nearest_vectors, quality,
                           quotations, secrets, tokenization)

SCHEMA = "doc_id long, text string, _spans int"  # an extra column whose name the jobs use themselves


def prose(rng, n, words="abcdefghij"):
    return " ".join("".join(rng.choice(words) for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(3, 80)), 0) for i in range(60)]
    for i in range(60, 130):  # copies with some words changed
        words = rows[rng.randrange(60)][1].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "new"
        rows.append((i, " ".join(words), 0))
    rows += [(200, None, 0), (201, "", 0), (202, " \n\t", 0), (203, "One", 0), (204, "one", 0), (205, "x " * 30000, None), (7, rows[7][1], 0)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 50)])
def test_components_equal_brute_force(docs, size, percent):
    rows = [(r.doc_id, shingles(r.text, size)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            b = rows[j][1]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for (doc, _), g in zip(rows, group):
        low[g] = min(doc, low.get(g, doc))
    expected = sorted((doc, len(s), low[g]) for (doc, s), g in zip(rows, group))
    assert sorted(map(tuple, jaccard_join.jaccard_components(docs, size, percent).collect())) == expected


def test_one_document_of_each_group_stays(docs):
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    named = {r.component_id for r in jaccard_join.jaccard_components(docs).collect()}
    assert sorted(ids) == sorted(named)


def test_edited_copies_of_one_text_make_no_row_per_pair(spark):
    rng = random.Random(9)
    base = prose(rng, 120).split()
    rows = []
    for i in range(200):  # about half of all pairs reach the similarity
        words = list(base)
        for at in rng.sample(range(120), rng.randint(0, 3)):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    described = jaccard_join.features(docs, 5, 80).localCheckpoint()
    lists = described.select("node", "n", F.explode("tokens").alias("token"))
    joined = spark.createDataFrame([], "node long, component long")
    found = jaccard_join.unsettled_pairs(lists, described, joined, 80).localCheckpoint()
    assert found.count() < 10 * len(rows)
    links = jaccard_join.crowd_links(found.where("crowded"), described, joined, docs, 5, 80).collect()
    sets = {r.node: shingles(rows[r.doc_id][1], 5) for r in described.collect()}
    assert len(links) < 10 * len(rows)
    assert all(100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) for a, b in links)
    group = {node: node for node in sets}
    for a, b in links:
        group = {node: group[a] if g == group[b] else g for node, g in group.items()}
    assert all(group[a] == group[b] for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))


def test_texts_that_share_an_id_are_judged_by_themselves(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(3, a), (5, a + " more"), (5, b), (6, c), (6, c + " more"), (6, ""), (6, "")]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text[:20]) for r in kept) == sorted([(3, a[:20]), (5, b[:20]), (6, c[:20]), (6, "")])


def test_operators_accept_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.jaccard_components(none).count() == 0
    assert secrets.redact_secrets(none).count() == 0
    assert language_model.score_texts(none, none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, labels).count() == docs.count()
    assert mixing.mix_documents(docs, mixing.label_domains(labels), mixing.TARGETS).count() == docs.count()
    unlabelled = docs.select("text", F.lit(None).cast("string").alias("lang"))
    assert {r.lang_pred for r in languages.identify_languages(docs, unlabelled).collect()} == {"und"}


def test_fingerprints_estimate_similarity():
    rng = random.Random(1)
    a = [prose(rng, 300) for _ in range(20)]
    b = [t[: len(t) * 2 // 3] + prose(rng, 100) for t in a]
    prints = [np.frombuffer(p, np.uint8) for p in fingerprints.pack_fingerprints(pa.array(a + b + [None, "", a[0].upper()]))]
    assert (prints[0] == prints[-1]).all() and not prints[-2].any() and not prints[-3].any()
    for i in range(20):
        equal = np.mean([((prints[i] ^ prints[20 + i]) & m == 0).mean() for m in (15, 240)])
        true = len(shingles(a[i], 5) & shingles(b[i], 5)) / len(shingles(a[i], 5) | shingles(b[i], 5))
        assert abs((equal - 1 / 16) / (15 / 16) - true) < 0.12


def test_encoding_equals_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        own = tokenization.Encoder(f.read())
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["", "It's ΣΑΣ İstanbul", "<|endoftext|>hi <|startoftext|>", "12 4.5!!! ##$", "日本語 👍🏽", "a" * 400, " \n", "\x00\x85 a"]
    texts += [prose(rng, 50, "aeinrstoué") for _ in range(200)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:50]
        assert own.decode(ids).decode() == library.decode(expected, skip_special_tokens=False)
    assert own.encode(None) == b""


def test_weak_credentials_need_their_other_parts(spark):
    # All credentials here are made up for the test.
    key = "Ab3" * 14
    far = "word " * 100
    rows = [(1, f"login: maria\n{key}\nhttps://db.example.org/x"), (2, f"see {key}"), (3, f"login: maria {far} {key}"),
            (4, "password=hunter22"), (5, "see https://example.org"), (6, None), (None, "token = abcdef1")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["name", "key", "address"], 4: ["assign"], None: ["assign"]}


def test_redaction_keeps_everything_else(spark):
    rows = [(1, "é password=hunter22 and token: 0123456789abcdef01234567 end", 9), (2, "nothing", 7), (3, None, None)]
    out = secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, _spans int")).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == [(1, "é [secret] and [secret] end", 9), (2, "nothing", 7), (3, None, None)]


def test_quotes_link_to_what_they_answer(spark):
    # A made-up exchange.
    rows = [(1, 0, "a", "Shall we meet?"), (1, 1, "b", "> Shall we meet?\nYes."), (1, 2, "a", ">> shall we  meet\n> Yes!\n\nWhere?"),
            (1, 3, "c", "Another matter"), (2, 0, "a", "> Shall we meet?\nWho asks?"), (2, 1, None, None)]
    out = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.turn): (r.thread, r.reply_to, r.text) for r in out.collect()}
    assert found == {(1, 0): (0, None, "Shall we meet?"), (1, 1): (0, 0, "Yes."), (1, 2): (0, 1, "\nWhere?"),
                     (1, 3): (3, None, "Another matter"), (2, 0): (0, None, "Who asks?"), (2, 1): (1, None, None)}


def test_nearest_vectors_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(150, 10))
    x[100:140] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 10), (902, [float("nan")] * 10), (903, [None, 1.0])]
    out = nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=7)
    found = {}
    for r in out.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for i in range(0, 150, 10):
        scores = x @ x[i]
        expected = [j for j in np.lexsort((np.arange(150), -scores.round(9))).tolist() if j != i][:7]
        assert found[i] == expected
    assert set(found) == set(range(0, 150, 10))


def test_long_vectors_are_found_among_many(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(20_000, 32))
    x *= (rng.lognormal(size=len(x)) / np.linalg.norm(x, axis=1))[:, None]
    vectors = spark.createDataFrame(pa.table({"vec_id": range(len(x)), "embedding": x.tolist()}))
    out = nearest_vectors.nearest(vectors, F.col("vec_id") % 200 == 0, k=10, least_rows=40).toPandas()
    found = out.groupby("query_id")["vec_id"].agg(set)
    scores = x[::200] @ x.T
    scores[np.arange(100), np.arange(0, 20_000, 200)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    assert np.mean([len(found[200 * i] & set(b.tolist())) / 10 for i, b in enumerate(best)]) > 0.9


def test_models_hold_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, folder).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows]) > 0.9
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in languages.document_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in rows]) > 0.97
    rows = [r for r in language_model.document_likelihoods(spark, folder).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


@pytest.mark.parametrize("targets", [{"a": 0.9, "b": 0.1}, {"a": 0.5, "b": 0.5}, {"a": 1.0}])
def test_mixed_domains_meet_their_targets(spark, targets):
    rng = random.Random(5)
    rows = [(i, prose(rng, 40, "abcde" if i % 2 else "defgh"), "a" if i % 2 else "b") for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, domain string")
    mixture, members = mixing.fit_mixture(docs, docs.where("doc_id < 200").select("doc_id", "domain"), targets)
    members = members.toPandas()
    odds = np.stack(members["odds"])
    rate = mixing.rates(odds, mixture.steps)
    tokens = (rate * members["n_tokens"]).to_numpy() @ odds
    assert (rate >= 0).all() and len(mixture.steps) < 15
    assert np.abs(tokens / tokens.sum() - [targets["a"], targets.get("b", 0)]).max() < 0.01
    mixed = mixing.mix_documents(docs, docs.where("doc_id < 200").select("doc_id", "domain"), targets)
    assert mixed.groupBy("doc_id").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("share,at_most,expected", [(0.9, (), 0.5), (0.1, (), 0.5), (0.9, ("b",), 0.9), (0.1, ("b",), 0.5)])
def test_scarce_domains_set_the_size_of_the_mix(spark, share, at_most, expected):
    rng = random.Random(6)
    rows = [(i, prose(rng, 40, "abcde" if i % 10 < 10 * share else "fghij"), "a" if i % 10 < 10 * share else "b") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = mixing.mix_documents(docs, docs.select("doc_id", "domain"), {"a": 0.5, "b": 0.5}, at_most=at_most)
    found = {r.domain: r["count"] for r in mixed.groupBy("domain").count().collect()}
    assert abs(found["a"] / sum(found.values()) - expected) < 0.06
    assert found["b" if share > 0.5 else "a"] > 190  # of 200 documents of the scarce domain


def test_rates_within_their_bounds_meet_the_targets(spark, data_root):
    rows = mixing.document_rates(spark, f"{data_root}/sf0.01").collect()
    assert all(0 <= r.rate <= 1 for r in rows)
    tokens = {d: sum(r.rate * r.n_tokens * r.domains[d] for r in rows) for d in mixing.TARGETS}
    for domain, target in mixing.TARGETS.items():
        assert abs(tokens[domain] / sum(tokens.values()) - target) < 0.002


def test_rates_equal_those_of_minute_steps_on_one_machine(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randint(5, 60), "abcde" if i % 3 else "defgh"), "a" if i % 3 else "b") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixture, members = mixing.fit_mixture(docs, docs.select("doc_id", "domain"), {"a": 0.4, "b": 0.6})
    members = members.toPandas()
    odds, n, share = np.stack(members["odds"]), members["n_tokens"].to_numpy(), np.array([0.4, 0.6])
    rate = np.ones(len(n))
    for _ in range(5000):
        tokens = (rate * n) @ odds
        miss = tokens - share * tokens.sum()
        rate = np.clip(rate - 0.01 * odds @ (miss - share @ miss) / n.sum(), 0, 1)
    assert np.abs(rate - mixing.rates(odds, mixture.steps)).max() < 0.02


def test_context_probabilities_add_up_to_one():
    shares = np.full(language_model.UNITS, 1 / language_model.UNITS)
    one, two, total = language_model.LogBilinear(shares).tables()
    assert abs(np.exp(one[3] + two[5] - total[3, 5]).sum() - 1) < 1e-3
