import datetime as dt
import json

from pyspark.sql import functions as F

from stargauge.sources import payloads, readmes, schemas

RUN = dict(run_id=1, search_topic="llm", created_after=None, position=1,
           fetched_at=dt.datetime(2026, 6, 1, 6), landed_at=dt.datetime(2026, 6, 1, 7))


def _frame(spark, bodies):
    rows = [tuple({**RUN, "position": i + 1, "payload": b}[f] for f in schemas.REPO_PAYLOADS.fieldNames())
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.REPO_PAYLOADS)


def test_defaults_apply_only_to_absent_keys(spark):
    bodies = [
        json.dumps({"id": 1, "full_name": "a/b"}),
        json.dumps({"id": 2, "full_name": "a/c", "fork": None, "license": None, "topics": None,
                    "stargazers_count": None, "owner": None}),
        json.dumps({"id": 3, "full_name": "a/d", "description": "x" * 4001, "owner": {"login": "a"},
                    "license": {"spdx_id": "MIT"}, "topics": ["LLM", " llm", "llm", "llm"],
                    "created_at": "2026-01-02T03:04:05Z", "fork": True, "archived": True}),
    ]
    rows = {r.id: r for r in payloads.parse_repo_payloads(_frame(spark, bodies)).collect()}
    a = rows[1]
    assert (a.stars, a.forks, a.open_issues, a.watchers, a.size_kb) == (0, 0, 0, 0, 0)
    assert a.topics == [] and a.is_fork is False and a.is_archived is False and a.description == ""
    assert a.owner is None and a.license is None
    b = rows[2]
    assert b.is_fork is None and b.license is None and b.topics is None and b.stars is None and b.owner is None
    c = rows[3]
    assert len(c.description) == 4000 and c.owner == "a" and c.license == "MIT"
    assert c.topics == ["LLM", " llm", "llm", "llm"]
    assert c.created_at == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert c.is_fork is True and c.is_archived is True


def test_rejects_have_reasons_and_partition_the_input(spark):
    bodies = [
        '{"id": 1, "full_name": "a/b"',   # truncated on purpose
        json.dumps({"full_name": "a/b"}),
        json.dumps({"id": None, "full_name": "a/b"}),
        json.dumps({"id": 1.5, "full_name": "a/b"}),
        json.dumps({"id": 7}),
        json.dumps({"id": 8, "full_name": None}),
        "[1, 2]",
        json.dumps({"id": 9, "full_name": "ok/ok"}),
        json.dumps({"id": 9, "full_name": "ok/ok"}),
    ]
    df = _frame(spark, bodies)
    parsed = payloads.parse_repo_payloads(df)
    rejects = payloads.reject_payloads(df)
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == sorted(["malformed", "missing_id", "missing_id", "missing_id", "missing_full_name",
                              "missing_full_name", "malformed"])
    assert parsed.count() == 2 and parsed.count() + rejects.count() == df.count()


def _decode(spark, contents):
    df = spark.createDataFrame([("r", dt.datetime(2026, 1, 1), c) for c in contents], schemas.README_PAYLOADS)
    return [r.readme_text for r in readmes.decode_readmes(df).collect()]


def test_decode_readmes_cases(spark):
    got = _decode(spark, ["aGVs\nbG8=\n", "aGV*sbG8=", "aGVsbG8", "a", "", None, "/2hp", "aG==bG8="])
    assert got == ["hello", "hello", "", "", "", "", "�hi", ""]


def test_decode_caps_at_50000_code_points(spark):
    import base64
    text = "é" * 50010
    got = _decode(spark, [base64.b64encode(text.encode()).decode()])
    assert got == ["é" * 50000]


def test_invalid_utf8_is_repaired_like_python(spark):
    import base64
    raw = [b"\xe2\x82A", b"\xff\xfehi", b"\xed\xa0\x80x", b"ok\xc3", b"\xf4\x90\x80\x80q"]
    got = _decode(spark, [base64.b64encode(b).decode() for b in raw])
    assert got == [b.decode("utf-8", "replace") for b in raw]


def test_parse_keeps_every_row_of_landed_table(spark, data_root):
    from stargauge.sources import tables
    df = tables.read_table(spark, f"{data_root}/odd", "repo_payloads")
    assert payloads.parse_repo_payloads(df).count() + payloads.reject_payloads(df).count() == df.count()
    assert payloads.parse_repo_payloads(df).where(F.col("id").isNull() | F.col("full_name").isNull()).count() == 0


def _python_decode(content):
    """The decoding rule restated in plain Python, as a brute-force reference."""
    import base64
    import re
    if content is None:
        return ""
    s = re.sub(r"[^A-Za-z0-9+/=]", "", content)
    core = s.rstrip("=")
    if not s or len(s) % 4 or "=" in core or len(s) - len(core) > 2:
        return ""
    try:
        raw = base64.b64decode(s, validate=True)
    except ValueError:
        return ""
    return raw.decode("utf-8", "replace")[:50000]


def test_decode_readmes_equals_python_on_landed_table(spark, data_root):
    from stargauge.sources import tables
    landed = tables.read_table(spark, f"{data_root}/odd", "readme_payloads")
    got = readmes.decode_readmes(landed).select("full_name", "fetched_at", "readme_text").collect()
    expected = [(r.full_name, r.fetched_at, _python_decode(r.content)) for r in landed.collect()]
    key = lambda t: (t[0], str(t[1]), t[2])
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_attach_readmes_equals_python_pick(spark, data_root):
    from stargauge import jobs
    from stargauge.operators import discovery
    from stargauge.sources import tables
    folder = f"{data_root}/odd"
    got = {r.id: (r.full_name, r.readme_content) for r in jobs.attach_readmes(spark, folder).collect()}
    work = {r.id: r.full_name for r in jobs.readme_worklist(spark, folder).collect()}
    pay = tables.read_table(spark, folder, "repo_payloads")
    as_of = discovery.run_as_of(pay, discovery.latest_run(pay))
    landed = tables.read_table(spark, folder, "readme_payloads").collect()
    expected = {}
    for id_, name in work.items():
        rows = [r for r in landed if r.full_name == name and r.fetched_at <= as_of]
        if not rows:
            expected[id_] = (name, "")
            continue
        newest = max(r.fetched_at for r in rows)
        expected[id_] = (name, max(_python_decode(r.content) for r in rows if r.fetched_at == newest))
    assert got == expected
