"""Links between two tokenizers' tokens, against a plain version over small made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from stargauge.llm import token_alignment


def plain_links(first, second):
    """Every pair of places whose byte ranges overlap."""
    spans = [list(zip([0, *ends], ends)) for ends in (first, second)]
    return [(i, j) for i, (a, b) in enumerate(spans[0]) for j, (c, d) in enumerate(spans[1]) if max(a, c) < min(b, d)]


def test_alignment_equals_brute_force():
    rng = random.Random(4)
    for size in [1, 2, 3, 5, 40, 200]:
        for share in (0.1, 0.6, 0.95):
            common = {k for k in range(1, size) if rng.random() < share}
            ends = [sorted({size} | {k for k in range(1, size) if k in common and rng.random() < 0.97 or rng.random() < 0.1}) for _ in range(2)]
            steps = token_alignment.align(*map(np.array, ends))
            places, i, j = [], 0, 0
            for step in steps.tolist():
                places.append((i, j))
                i, j = i + (step & 1), j + (step >> 1)
            assert places == plain_links(*ends) and (i, j) == (len(ends[0]), len(ends[1]))
    assert len(token_alignment.align(np.array([], int), np.array([], int))) == 0


def expected_rows(rows, folder):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: i for i, c in enumerate(token_alignment.byte_characters())}
    found = []
    for doc, text in rows:
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        parts = [[bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            ids, parts = [[], []], [[], []]
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        links = plain_links(*ends)
        groups, low = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            high = [e.index(end) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, x[p:q])) for x, p, q in zip(ids, low, high)))
            low = high
        found.append((doc, ids, [(ids[0][i], ids[1][j]) for i, j in links], ";".join(groups)))
    counts = Counter(pair for _, _, links, _ in found for pair in links)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    return sorted((doc, groups, len(ids[0]), len(ids[1]), len(groups.split(";")) if groups else 0, len(links),
                   sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links)) for doc, ids, links, groups in found)


@pytest.mark.parametrize("held", [1 << 20, 8, 0])
def test_weighed_links_equal_a_plain_version(spark, monkeypatch, held):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", held)  # the other pairs' counts come by a join
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(["alignment", "Tokens", "of the", "été", "x1y22", "  ", "\n", "ünder"]) for _ in range(30))) for i in range(20)]
    rows += [(50, None), (51, ""), (52, " "), (53, "<|endoftext|> and <s>"), (54, "a ▁ b"), (55, "日本 👍🏽"), (3, rows[3][1]), (None, "no id"),
             (56, "long " * 3000)]
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int")
    aligned = token_alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
                                           token_alignment.Linked.groups)
    out = token_alignment.weigh_links(aligned)
    assert out.columns == ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    got = sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in out.collect())
    assert got == expected_rows([(-1 if doc is None else doc, text) for doc, text in rows], folder)


def test_empty_tables_give_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert token_alignment.weigh_links(aligned).count() == 0
