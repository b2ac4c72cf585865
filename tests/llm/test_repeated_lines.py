"""Removal of shared lines against plain Python over all documents."""

import hashlib
import re

from matchflow.llm import repeated_lines
from tests.llm.tables import DOCUMENTS, write_documents

MENU = "Home | News | Weather | Sport"


def key(line):
    return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def plain(texts):
    holders = {}
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc_id)
    lost = {line: max(found) for line, found in holders.items() if len(found) >= 3}
    rows = []
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if lost.get(key(line), doc_id) == doc_id]
        rows.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(rows)


def test_matches_a_plain_count(spark, scratch):
    texts = {1: None, 2: "", 3: "\n\n", 4: MENU, 5: f"{MENU}\nown text of five\n{MENU}\n", 6: f"\t{MENU.upper()} \r\nown text of six", 7: "x" * 19,
             8: "x" * 19, 9: "x" * 19, 10: "É" * 20, 11: "é" * 20, 12: "É" * 20, 13: "É" * 20, 14: "twice only, this long line", 15: "twice only, this long line",
             16: " " + MENU, 17: "\n".join(f"line number {k} of a very long text" for k in range(30_000)), 18: "line number 7 of a very long text", 19: "line number 7 of a very long text"}
    texts |= {k: f"{MENU}\n{'common in half of all ' * (k % 2)}\ntext {k} with a line of its own" for k in range(100, 400)}
    got = repeated_lines.line_report(spark, write_documents(spark, scratch, texts)).collect()
    assert sorted(map(tuple, got)) == plain(texts)


def test_runs_are_merged_in_levels(spark):
    runs = repeated_lines.LineRuns(spark)
    for batch in range(6):
        lines = [(b"rare%d" % batch, 1, -batch), (b"spread", 1, -batch), (b"common", 3, -batch)]
        runs.add(spark.createDataFrame(lines, "key binary, docs bigint, last bigint"))
    assert [len(level) for level in runs.levels] == [2, 1]
    # The common line added nothing after the first run.
    assert [spark.table(name).where("key = 'common'").count() for name in runs.levels[0]] == [0, 0]
    assert sorted((bytes(r.key), r.last) for r in runs.common().collect()) == [(b"common", 0), (b"spread", 0)]


def test_shared_and_missing_ids_empty_tables_and_clashing_columns(spark):
    rows = [(1, MENU, "en", "a", 0), (1, MENU, "en", "b", 0), (2, MENU, "en", "c", 0), (None, f"{MENU}\nend", None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumnsRenamed({"lang": "doc", "source": "keys", "n_chars": "lost_lines"})
    cleaned = repeated_lines.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in cleaned.collect()) == [(0, ""), (0, "end"), (1, ""), (1, ""), (2, MENU)]
    # Two documents of different number aren't enough, however often their rows repeat.
    assert repeated_lines.without_repeated_lines(docs.where("doc_id > 0")).where("text = ''").count() == 0
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0
