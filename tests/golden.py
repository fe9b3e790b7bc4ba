"""A small hand-written repository set whose scores were worked out by hand.

Rows sit on the boundaries of the scoring rules: a repository fetched twice, one without
stars, one created in the future of its push, a fork, an unknown fork flag, an undated one.
"""

import datetime as dt

from stargauge.sources import schemas

AS_OF = dt.datetime(2026, 6, 1)


def d(s):
    return dt.datetime.fromisoformat(s)


def _repo(id, full_name, stars, forks, issues, created, pushed, fetched, topics, is_fork, readme,
          archived=None):
    return {
        "id": id, "full_name": full_name, "owner": full_name.split("/")[0], "name": full_name.split("/")[1],
        "description": None, "language": "Python", "stars": stars, "forks": forks, "open_issues": issues,
        "watchers": None, "size_kb": None, "created_at": created and d(created), "updated_at": None,
        "pushed_at": pushed and d(pushed), "fetched_at": d(fetched), "topics": topics, "license": None,
        "homepage": None, "default_branch": None, "is_fork": is_fork, "is_archived": archived,
        "readme_content": readme,
    }


RAW_ROWS = [
    _repo(1, "acme/alpha", 1000, 100, 50, "2026-02-21 00:00", "2026-05-31 01:00", "2026-05-31 12:00",
          ["python", "llm", "rag"], False, "# Alpha"),
    _repo(1, "acme/alpha", 900, 90, 40, "2026-02-21 00:00", "2026-05-20 00:00", "2026-05-21 00:00",
          ["llm"], False, "old"),
    _repo(2, "acme/beta", 0, 5, 3, "2026-05-31 18:00", None, "2026-05-31 20:00", [], False, ""),
    _repo(3, "zed/Gamma", 300, 30, 600, "2026-05-02 00:00", "2026-03-20 00:00", "2026-05-31 00:00",
          ["rag", "llm"], False, "g", archived=True),
    _repo(4, "zed/delta", None, None, None, "2024-06-01 00:00", "2025-01-01 00:00", "2026-05-30 00:00",
          None, False, None),
    _repo(5, "kit/epsilon", 450, 9, 50, "2026-03-03 00:00", "2026-06-02 12:00", "2026-05-30 23:59",
          ["generative-ai", "LLM", "yolo"], False, "e"),
    _repo(6, "kit/fork", 10, 1, 1, "2026-01-01 00:00", None, "2026-05-31 12:00", [], True, None),
    _repo(7, "kit/unknown", 10, 1, 1, "2026-01-01 00:00", None, "2026-05-31 12:00", [], None, None),
    _repo(8, "kit/undated", 10, 1, 1, None, None, "2026-05-31 12:00", [], False, None),
]

CONTRIBUTORS = [(1, "ann", 50, AS_OF), (1, "bo", 20, AS_OF), (1, "cy", 20, AS_OF), (3, "ann", 7, AS_OF),
                (99, "dee", 1, AS_OF)]
RELEASES = [(1, 1, None, None, d("2026-01-01 00:00"), False, AS_OF),
            (2, 1, None, None, d("2026-03-04 00:00"), True, AS_OF),
            (3, 3, None, None, d("2026-03-03 00:00"), False, AS_OF),
            (4, 5, None, None, None, False, AS_OF),
            (5, 99, None, None, d("2026-05-01 00:00"), False, AS_OF)]

# id -> (repo_age_days, days_since_push, stars_per_day, fork_to_star_ratio, contributor_count,
#        release_count, days_since_release, momentum_score, maintenance_score, category)
EXPECTED = {
    1: (100, 0, 10.0, 0.1, 3, 2, 89, 0.83, 0.99, "LLM / Language Models"),
    2: (1, 9999, 0.0, 0.0, 0, 0, None, 0.17, 0.1, "Other AI"),
    3: (30, 73, 10.0, 0.1, 1, 1, 90, 0.94, 0.4, "RAG / Retrieval"),
    4: (730, 516, 0.0, 0.0, 0, 0, None, 0.25, 0.1, "Other AI"),
    5: (90, -1, 5.0, 0.02, 0, 1, None, 0.75, 0.6778, "Computer Vision"),
}


def frames(spark):
    raw = spark.createDataFrame([tuple(r[f] for f in schemas.RAW_REPOS.fieldNames()) for r in RAW_ROWS],
                                schemas.RAW_REPOS)
    contributors = spark.createDataFrame(CONTRIBUTORS, schemas.RAW_CONTRIBUTORS)
    releases = spark.createDataFrame(RELEASES, schemas.RAW_RELEASES)
    return raw, contributors, releases
