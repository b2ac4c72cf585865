"""Near-duplicates against a plain comparison of all pairs, and the sketches behind them."""

import random

import numpy as np
import pyarrow as pa
import pytest

from matchflow.llm import near_duplicates as nd
from matchflow.llm import shingles
from matchflow.llm.columns import split_by_keys
from tests.llm.tables import DOCUMENTS, write_documents


def plain_set(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\v", " ").replace("\f", " ")
    for space in "\t\n\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_components(texts):
    sets = {k: plain_set(text) for k, text in texts.items()}
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(sets[k]), root[k]) for k in texts}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_texts(rng):
    texts, key = {1: None, 2: "", 3: " \n", 4: "A b", 5: "a\tB", 6: "a b c", 7: "É", 8: "é"}, 10
    passage = [f"p{k}" for k in range(60)]
    for group in range(6):
        base = [f"g{group}w{k}" for k in range(120)]
        for _ in range(9):
            texts[key := key + 1] = edited(rng, base, rng.choice([0, 0, 1, 2, 3, 4, 6, 9]))
        texts[key := key + 1] = " ".join(passage + base[:50])
    return texts


@pytest.mark.parametrize("block", [8192, 4])
def test_components_match_all_pairs(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(nd, "BUCKET_BLOCK", block)
    monkeypatch.setattr(nd, "FAMILY_BLOCK", block)
    monkeypatch.setattr(nd, "PARTNERS", block)
    texts = made_up_texts(random.Random(block))
    rows = nd.near_duplicates(spark, write_documents(spark, scratch, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(300)] + [(1001, 1000)], "node bigint, root bigint")
    roots = {r.node: r.root for r in nd.connected(edges).collect()}
    assert roots == {k: 0 for k in range(1, 301)} | {1001: 1000}


def test_rows_that_stay(spark):
    text = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(5, text, "en", "a", 1, 1), (3, text, "en", "a", 1, 2), (None, text, None, None, None, 3), (9, None, None, None, None, 4),
                                  (3, text, "en", "a", 1, 2), (9, None, None, None, None, 4), (None, "", None, None, None, 5)],
                                 DOCUMENTS + ", component_id int")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r[5] for r in kept.collect()) == [2, 3, 4, 5]
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 6000, np.uint64)
    one, other = pool[:4000], pool[500:4500]
    a, b = shingles.registers(one), shingles.registers(other)
    assert (np.maximum(a, b) == shingles.registers(np.union1d(one, other))).all()
    likely = lambda least: shingles.likely_similar(a, b[None], 4000, np.array([4000]), least)[0]
    assert likely(0.6) and not likely(0.92)


def test_the_estimate_hides_no_link():
    """20,000 pairs of sets that share exactly 75% of their members."""
    rng = np.random.default_rng(8)
    for _ in range(20_000):
        pool = rng.integers(0, 1 << 63, 40, np.uint64)
        one, other = shingles.registers(pool[:35]), shingles.registers(pool[5:])
        assert shingles.likely_similar(one, other[None], 35, np.array([35]), nd.LIKELY)[0]
        keys = nd.band_keys(pa.array([one.tobytes(), other.tobytes()])).to_pylist()
        assert set(keys[0]) & set(keys[1])


def test_few_other_rows_are_shuffled_for_a_join(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id", "id as bucket")
    for keys in (spark.range(0, 20_000, 40).toDF("doc_id"), spark.range(0).toDF("doc_id")):
        wanted = {r.doc_id for r in keys.collect()}
        perhaps, others = (part.collect() for part in split_by_keys(rows, keys, "doc_id"))
        assert sorted(r.bucket for r in perhaps + others) == list(range(20_000))
        assert wanted <= {r.doc_id for r in perhaps} and len(perhaps) <= len(wanted) + 2_000
