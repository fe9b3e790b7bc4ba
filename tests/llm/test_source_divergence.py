"""Distances of sources against a plain version over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stargauge.llm import source_divergence


def plain(rows, least_docs, top_terms):
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
    docs, counts, langs = Counter(), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        found = words(text)
        docs.update((lang, w) for w in set(found))
        counts[lang, source].update(found)
        langs[lang].add(source)
    out = []
    for lang, sources in langs.items():
        kept = [w for (own, w), n in docs.items() if own == lang and n >= least_docs]

        def chances(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 1_000_000_000 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        p = {s: chances(counts[lang, s]) for s in sources}
        q = chances(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(t, sum(abs(p[s][w] - p[t][w]) for w in kept)) for t in sources if t != s]
            terms = [(w, p[s][w] - q[w]) for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top_terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(found[:most])]
    return sorted(out)


@pytest.mark.parametrize("held", [200_000, 3])
def test_distances_equal_a_plain_version(spark, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    rng = random.Random(2)
    vocabulary = ["The", "of", "été", "日本", "Zebra", "can't", "a1b", "fox", "ÉTÉ", "😀x", "jump", "over"]
    rows = []
    for i in range(300):
        source = f"s{min(rng.randrange(6), rng.randrange(6))}"
        some = vocabulary[:4] + [w for k, w in enumerate(vocabulary[4:]) if (k + int(source[1])) % 3]
        rows.append((rng.choice(["en", "fr"]), source, " ".join(rng.choice(some) for _ in range(rng.randrange(12)))))
    rows += [("en", "silent", None), ("en", None, "of the fox"), (None, "s1", "alone"), (None, "s2", ""), ("de", "one", "the"), rows[0], rows[0],
             ("fr", "long", "fox " * 20_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, value int")
    got = sorted(map(tuple, source_divergence.divergence(docs, 30, 4).collect()))
    assert got == plain(rows, 30, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence.divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
