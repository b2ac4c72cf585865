"""Licence texts are found whatever their case, punctuation, copyright lines or spelling."""

import re
import textwrap
import time
from pathlib import Path

import pytest

from matchflow.llm import license_scan
from matchflow.llm.license_texts import WHOLE, known_texts


def test_known_texts_stay_apart(spark):
    known = license_scan.known_digests(spark)
    assert known.count() == known.select("digest").distinct().count()
    texts = spark.createDataFrame(known_texts(), "license_id string, text string")
    owners = texts.groupBy(license_scan.digest(texts["text"])).agg({"license_id": "collect_set"})
    assert all(len(r[1]) == 1 for r in owners.collect())


def test_variants_and_odd_rows(spark):
    mit = WHOLE["MIT"]
    rows = [
        (1, f"Copyright (c) 2020 Jo\n\n{mit.upper()}"), (2, "An essay.\n\nReleased under\nthe MIT License.\n\nThe end."), (3, "text\nReleased under the mit licence!\nmore"),
        (4, mit.replace("free of charge", "for a fee")), (5, None), (6, ""), (7, "Licensed under CC-BY-NC 4.0"), (7, "Licensed under CC-BY-NC 4.0"),
        (8, "© someone\nThis work is licensed under the GNU General Public Licence, version 3."), (9, re.sub(", ", ",\n", WHOLE["ISC"])), (10, "word " * 100_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted((r.doc_id, r.part, r.place, r.license_id) for r in license_scan.licenses_in(docs, license_scan.known_digests(spark)).collect())
    assert got == [(1, "text", 0, "MIT"), (2, "line", 3, "MIT"), (2, "paragraph", 1, "MIT"), (3, "line", 1, "MIT"), (7, "text", 0, "CC-BY-NC-4.0"),
                   (7, "text", 0, "CC-BY-NC-4.0"), (8, "line", 1, "GPL-3.0"), (8, "text", 0, "GPL-3.0"), (9, "text", 0, "ISC")]


def test_standard_wrapping(spark):
    """Licences wrapped as they are usually published, at widths that start lines with "copyright" or "(c)"."""
    wrap = lambda text, width: "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n"))
    isc = WHOLE["ISC"].replace("provided that the above copyright", "provided that the above\ncopyright")
    assert "\ncopyright notice and this permission notice appear in all copies." in isc
    owners = ("Copyright (c) 2020, Jo\nAll rights reserved.", "Copyright 2019-2020 Jo\nCopyright Sam Doe\n\nAll rights reserved.", "(c) 2020 Jo. All rights reserved.", "# © Jo\n# All rights reserved.")
    texts = [("ISC", isc)] + [(name, f"{owner}\n\n{wrap(text, width)}") for name, text in WHOLE.items() for owner in owners for width in (40, 64, 72, 79)]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id int, text string")
    found = license_scan.licenses_in(docs, license_scan.known_digests(spark)).filter("part = 'text'").collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == [(k, name) for k, (name, _) in enumerate(texts)]


@pytest.mark.skipif(not Path("/usr/share/common-licenses/GPL-3").exists(), reason="needs the licence texts that Debian installs")
def test_full_texts_of_long_licences(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    rows = [(name, Path("/usr/share/common-licenses", file).read_text("utf-8")) for file, name in names.items()]
    rows += [(name, " ".join(text.split("\n\n", 1)[0].split()) + "\n\n" + text.split("\n\n", 1)[1].replace("https:", "http:")) for name, text in rows]
    found = license_scan.licenses_in(spark.createDataFrame(rows, "doc_id string, text string"), license_scan.known_digests(spark)).filter("part = 'text'")
    assert sorted((r.doc_id, r.license_id) for r in found.collect()) == sorted((name, name) for name, _ in rows)


def test_long_runs_of_spaces_are_read_once(spark):
    texts = spark.createDataFrame([("Copyright 2020 Jo\n" + " " * 1_000_000 + "end",), ("Copyright 2020 Jo\n \t-\n",)], "text string").repartition(1).cache()
    texts.count()
    start = time.perf_counter()
    assert [r[0] for r in texts.select(license_scan.canonical(texts["text"])).collect()] in (["end", ""], ["", "end"])
    assert time.perf_counter() - start < 5
