"""Settings that define results: topics, taxonomy, score weights, text caps, defaults."""

from __future__ import annotations

import datetime as _dt

SCHEMA_VERSION = "0.1.0"

# Language the topic searches ask for.
LANGUAGE = "python"

# Tracked seed topics, in search order; the index of a topic is its priority when the
# same repository is found by several searches.
SEED_TOPICS = (
    "llm",
    "rag",
    "agents",
    "computer-vision",
    "nlp",
    "machine-learning",
    "deep-learning",
    "transformers",
    "generative-ai",
    "stable-diffusion",
    "langchain",
)

# Results kept per topic search, and the recent ("rising") search settings.
REPOS_PER_TOPIC = 150
RISING_LOOKBACK_DAYS = 60
RISING_CANDIDATES_PER_TOPIC = 200
RISING_TOP_N = 100

# A stored README younger than this is reused instead of fetched again.
README_REUSE_HOURS = 24

# Text caps, in characters (code points).
DESCRIPTION_CAP = 4000
README_CAP = 50000
PREVIEW_CAP = 200

# Category labels and the topic tags that map to them. A repository takes the label of
# the first of its own topics that appears here; topics are matched exactly.
CATEGORY_TAGS = (
    ("RAG / Retrieval", ("rag", "retrieval-augmented-generation")),
    ("AI Agents", ("agents", "ai-agents", "langchain", "autogen")),
    ("LLM / Language Models", ("llm", "large-language-model", "gpt", "chatgpt", "transformers")),
    ("Image Generation", ("stable-diffusion", "diffusion", "text-to-image")),
    ("Computer Vision", ("computer-vision", "object-detection", "image-classification", "yolo")),
    ("NLP", ("nlp", "natural-language-processing", "text-classification", "sentiment-analysis")),
    ("ML Framework", ("machine-learning", "deep-learning", "pytorch", "tensorflow", "jax")),
    ("Data / ML Ops", ("mlops", "data-pipeline", "feature-store")),
)
OTHER_CATEGORY = "Other AI"

# Momentum weights: stars per day, push recency, fork ratio, issue activity.
MOMENTUM_WEIGHTS = (0.40, 0.30, 0.15, 0.15)
# Maintenance weights: push recency, recent release, issue health.
MAINTENANCE_WEIGHTS = (0.50, 0.30, 0.20)

# Score parameters.
PUSH_HORIZON_DAYS = 365
NEVER_PUSHED_DAYS = 9999
RECENT_RELEASE_DAYS = 90
NO_STARS_ISSUE_HEALTH = 0.5
SCORE_DECIMALS = 4

# Dashboard defaults.
RISING_AGE_LIMIT = 90
RISING_STARS_TOP = 20
SCATTER_TOP = 50
COMPARE_MAX = 4
TOP_CONTRIBUTORS = 10
BOARD_COLUMNS = (
    "full_name",
    "category",
    "stars",
    "forks",
    "momentum_score",
    "maintenance_score",
    "days_since_push",
)
RISING_COLUMNS = (
    "full_name",
    "category",
    "stars",
    "momentum_score",
    "repo_age_days",
    "stars_per_day",
    "days_since_push",
)

# URL prefixes used by the detail card and the README image rewrite.
REPO_URL_PREFIX = "https://github.com/"
RAW_FILE_PREFIX = "https://raw.githubusercontent.com/"
RAW_FILE_SUFFIX = "/HEAD/"

# Default scoring time for the daily job when no run time is given.
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)


def category_of_tag() -> dict[str, str]:
    """Tag -> label, as a plain mapping."""
    return {tag: label for label, tags in CATEGORY_TAGS for tag in tags}
