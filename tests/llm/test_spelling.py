"""Spelling forms against plain Python that compares every pair of words."""

import collections
import re
import zlib

from matchflow.llm import spelling
from tests.llm.tables import DOCUMENTS, write_documents

VOCABULARY = "word string, n bigint"


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def plain_forms(counts):
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best is not None and counts[best] >= 5 * counts[word] else None

    def root(word):
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def rows_of(found):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}


def test_forms_match_a_comparison_of_all_pairs(spark):
    words = {"harbour": 5000, "harbor": 900, "harbur": 100, "harbr": 6, "harbours": 5000, "arbour": 40, "hharbour": 7, "aaaa": 5, "aaaaa": 25,
             "aaaaaa": 125, "été-là": 9, "ete-là": 50, "x": 5, "y": 60, "日本語文": 5, "日本文": 30, "a" * 3000: 5, "a" * 3001: 25, "lonely": 8}
    words |= {f"w{k:03b}{k % 5}end": 5 + k * k for k in range(40)}
    found = spelling.spelling_forms(spark.createDataFrame(list(words.items()), VOCABULARY))
    assert rows_of(found) == plain_forms(words)
    assert rows_of(found)["harbr"][:2] == ("harbor", "harbour")


def test_words_of_documents(spark, scratch):
    texts = {1: None, 2: "", 3: "Harbour HARBOUR harbour1harbour-Harbour ÉTÉLÀS étélàs x", 4: "harbours " * 5000 + "harbour " * 700, 5: "harbuor " * 6}
    counts = collections.Counter()
    for doc_id, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            checksum = zlib.crc32(f"{doc_id}:{run}".encode())
            if checksum % 199 == 0:
                run = run[: checksum % len(run)] + run[checksum % len(run) + 1:]
            counts[run] += len(run) >= 6
    expected = plain_forms({word: n for word, n in counts.items() if n >= 5})
    assert expected and rows_of(spelling.spelling_variants(spark, write_documents(spark, scratch, texts))) == expected


def test_slips_leave_out_one_letter(spark):
    """Some of 2,000 documents must leave a letter out of the same word."""
    docs = spark.createDataFrame([(k, "harbours", None, None, None) for k in range(2000)], DOCUMENTS)
    expected = collections.Counter()
    for k in range(2000):
        checksum = zlib.crc32(f"{k}:harbours".encode())
        expected["harbours" if checksum % 199 else "harbours"[: checksum % 8] + "harbours"[checksum % 8 + 1:]] += 1
    assert len(expected) > 2 and {r.word: r.n for r in spelling.word_counts(docs).collect()} == expected


def test_empty_tables_missing_ids_and_further_columns(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], VOCABULARY)).count() == 0
    docs = spark.createDataFrame([(None, "harbour harbour", 1, 2), (None, "harbour harbour", 1, 2), (None, None, 1, 2)], "doc_id bigint, text string, word int, n int")
    assert [tuple(r) for r in spelling.word_counts(docs).collect()] == [("harbour", 4)]
    assert spelling.word_counts(docs.limit(0)).count() == 0
