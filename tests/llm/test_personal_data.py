"""Personal data against plain patterns, and identifiers that only their surroundings show. All of it is made up for the test."""

import hashlib
import os
import random
import re

import pytest

from stargauge.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    keeps = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
             "card": lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d), "phone": lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15}
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text) if keeps[kind](m[0]))


def test_known_forms_equal_their_plain_patterns():
    rng = random.Random(7)
    parts = ["a", "b.c", "@", "x@y.z", "_", ".", "-", " ", "+", "1", "12", "255", "256", "4111111111111111", "4111 1111 1111 1111", "(", ")", "%", "+1 (279) 555-0024", "Z"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        got = sorted((a, kind, personal_data.KINDS[kind], b) for a, b, kind in personal_data.find_identifiers(text.encode()) if kind < personal_data.CANDIDATE)
        assert got == plain(text), text


@pytest.mark.parametrize("text", ["1" * 200_000, "a" * 200_000, "1." * 100_000, "@" * 100_000, "+1" + "(" * 200_000, "a@b" * 60_000, "1 " * 100_000, "(1" * 100_000])
def test_long_runs_take_linear_time(text):
    personal_data.find_identifiers(text.encode())


def test_surroundings_show_identifiers_of_unknown_form(spark):
    rng = random.Random(3)
    rows = [(i, f"é some words here then call me at +1 (279) 555-{i:04d} before noon") for i in range(12)]
    rows += [(100, "é please call me at 555-0199 today"), (101, "the order has 555-0199 parts"), (102, None), (103, ""), (None, "call me at 555-0142"), (100, "again")]
    # What follows other words is mostly no identifier.
    rows += [(200 + i, f"the order has {rng.choice(['many', 'few', 'no', 'some', 'more'])}{i} parts") for i in range(20)]
    rows += [(300, "the order has 4155550101 parts"), (301, "x" * 50_000)]
    # Some texts begin with a number, but most with a plain word.
    rows += [(400 + i, f"+1 (279) 555-1{i:03d} comes first") for i in range(5)] + [(450, "4155550102 comes first")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, found int")
    out = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in personal_data.personal_spans(docs).collect()]
    assert len(out) == len(rows)
    found = {doc: spans for doc, spans in out if spans}
    assert found.pop(100) == [("phone_like", 20, 28)] and found.pop(None) == [("phone_like", 11, 19)]
    assert set(found) == {*range(12), *range(400, 405)} and all([s[0] for s in spans] == ["phone"] for spans in found.values())


def test_empty_tables_give_no_rows(spark):
    assert personal_data.personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_equal_their_plain_patterns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in personal_data.document_personal_data(spark, folder).collect():
        spans = plain(texts[r.doc_id])
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == kind for s in spans) for kind in FORMS]
