"""Benchmark search against a plain scan for every window, and the index against string search."""

import hashlib
import random
import re

import numpy as np
import pytest

from matchflow.llm import decontamination as dc
from matchflow.llm.fm_index import FMIndex
from tests.llm.tables import DOCUMENTS, write_documents


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_result(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        for k in range(max(1, len(own) - 12) if own else 0):
            window = own[k : k + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("seed", range(5))
def test_index_finds_every_occurrence(seed):
    rng = random.Random(seed)
    text = [rng.choice([0, 1, 1, 2, 3]) for _ in range(400)] + [0]
    index = FMIndex(np.array(text))
    patterns = [[rng.choice([1, 2, 3, 4]) for _ in range(rng.randint(1, 5))] for _ in range(60)]
    lengths = np.array([len(p) for p in patterns])
    low, high = index.search(np.array([p + [0] * (5 - len(p)) for p in patterns]), lengths)
    for k, pattern in enumerate(patterns):
        at = sorted(index.locate(np.arange(low[k], high[k])).tolist())
        assert at == [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]


def test_contamination_matches_a_plain_scan(spark, scratch):
    rng = random.Random(1)
    pick = lambda n: " ".join(rng.choice(["a", "b", "Über", "c9", "d,", "é"]) for _ in range(n))
    items = [(2, pick(30)), (10, pick(16)), (3, "Short item"), (4, "!?"), (5, None), (2, pick(14)), (7, "a b a b a b a b a b a b a b")]
    texts = {1: None, 2: "", 3: "...", 4: "a short; ITEM here", 5: pick(3000), 6: f"{pick(50)} {items[0][1]} {pick(400)}",
             7: items[1][1].upper().replace("ÜBER", "Über").replace("É", "é"), 8: "short", 9: "item", 10: "a b " * 4000,
             11: " ".join(items[0][1].split()[:13]) + " x " + items[1][1]}
    folder = write_documents(spark, scratch, texts)
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = dc.benchmark_contamination(spark, folder).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows}
    assert got == {doc_id: plain_result(text, items) for doc_id, text in texts.items()}
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows}
    assert spans[4] == ["short; ITEM"] and spans[8] == [] and len(spans[10]) == 1


def test_several_blocks_find_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(k, f"item {k} " + " ".join(f"w{k}x{j}" for j in range(20))) for k in range(9)], "item_id int, text string")
    texts = items.selectExpr("cast(item_id as bigint) doc_id", "concat('Before. ', text, ' after') text")
    one = texts.select("doc_id", dc.benchmark_found(texts["text"], items).alias("f")).collect()
    monkeypatch.setattr(dc, "BLOCK_BYTES", 300)
    assert texts.select("doc_id", dc.benchmark_found(texts["text"], items).alias("f")).collect() == one
    assert all(r.f["items"] == [str(r.doc_id)] and r.f.n_hit == 22 for r in one)


def test_drop_keeps_other_rows_as_they_are(spark):
    long = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, long, "en", "a", 1, 5), (1, long, "en", "a", 1, 5), (2, "clean text", None, None, None, None),
                                  (3, None, "en", "a", 0, 1)], DOCUMENTS + ", found int")
    benchmark = spark.createDataFrame([("x", long)], "item_id string, text string")
    kept = dc.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert dc.drop_contaminated(docs, benchmark.limit(0)).count() == 4 and dc.drop_contaminated(docs.limit(0), benchmark).count() == 0
