"""Repeated strings against a plain count of every string, and suffix order against sorting."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from matchflow.llm import repeated_text as rt
from matchflow.llm.suffix_order import suffix_order
from tests.llm.tables import write_documents


def plain_result(texts):
    raw = {k: (text or "").encode() for k, text in texts.items()}
    times = Counter(text[i : i + 200] for text in raw.values() for i in range(len(text) - 199))
    result = {}
    for k, text in raw.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if times[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(text, gone[:-1], strict=True) if not g)
        result[k] = (len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("seed", range(30))
def test_suffix_order(seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(1, 2 + seed % 4, rng.integers(1, 200))
    assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("block", [1024, 3])
def test_spans_match_a_plain_count(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(rt, "SURROUNDINGS_BLOCK", block)
    rng = random.Random(block)
    word = lambda: "".join(rng.choice("abcdeé ñ") for _ in range(rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(60), text(45), text(200)]
    texts = {1: None, 2: "", 3: "short", 4: text(300), 5: "ab" * 400, 6: "x" * 199, 7: "x" * 199, 8: "y" * 201, 9: text(40)}
    for k in range(10, 40):
        texts[k] = text(rng.randint(0, 80)) + rng.choice(passages)[rng.randint(0, 60):] + text(rng.randint(0, 80))
    texts |= {50: texts[4], 51: texts[4][:700] + "!" + texts[4][700:], 52: texts[4][100:], 53: passages[2] * 2}
    rows = rt.repeated_text(spark, write_documents(spark, scratch, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == plain_result(texts)


def test_short_common_passages_stay(spark, scratch):
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = letters(199)
    texts = {k: letters(300) + "|-"[k] + passage + "+*"[k] + letters(300) for k in range(2)}
    rows = rt.repeated_text(spark, write_documents(spark, scratch, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == plain_result(texts)
    assert not any(r.n_removed for r in rows)


def test_rows_that_share_or_lack_an_id(spark, scratch):
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage, own, twice = letters(250), letters(300), letters(220)
    texts = [(1, own + passage), (1, letters(500)), (None, passage), (None, letters(400)), (7, twice), (7, twice), (0, letters(300))]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = rt.repeated_text(spark, scratch).collect()
    expected = plain_result(dict(enumerate(text for _, text in texts)))
    assert sorted(map(repr, ((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows))) == sorted(
        repr((doc_id, *expected[k])) for k, (doc_id, _) in enumerate(texts))
