"""Downloaded zip archives: choosing, unpacking, pooling with clash resolution, and loading."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from helpers import assert_same_rows, doc, dumps, ts
from matchflow.operators import flatten, sinks
from matchflow.operators.validate import parse_files
from matchflow.plans import loads
from matchflow.sources import archives as src

ONE = dumps(doc())
ONE_REVISED = dumps(doc(outcome={"winner": "Blue Herons", "by": {"wickets": 5}}))
TWO = dumps(doc(city="Elm Bay"))
FOUR = dumps(doc(gender="female"))


def _zip(members: dict[str, bytes | str], folders: tuple[str, ...] = ()) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder in folders:
            zf.writestr(zipfile.ZipInfo(folder), b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return out.getvalue()


FEMALE = _zip({"1.json": ONE, "2.json": TWO, "README.txt": "notes", "sub/3.json": ONE, "EXTRA.JSON": ONE,
               "5.json": "{broken"}, folders=("sub/",))
MALE = _zip({"1.json": ONE_REVISED, "4.json": FOUR})
MALE_OLD = _zip({"2.json": TWO})
ARCHIVES = [
    ("downloads/b1/odis_female_json.zip", "2024-01-01 00:00:00", FEMALE),
    ("downloads/b2/odis_male_json.zip", "2024-01-02 00:00:00", MALE),
    ("downloads/b6/odis_male_json.zip", "2023-12-01 00:00:00", MALE_OLD),
    ("downloads/b3/odis_male_json (1).zip", "2024-03-01 00:00:00", MALE),
    ("downloads/b4/t20s_male_json.zip", "2024-03-01 00:00:00", MALE),
    ("downloads/b5/odis_female_json.zip", "2024-02-01 00:00:00", MALE[: len(MALE) // 2]),
]


@pytest.fixture(scope="module")
def archives(spark):
    rows = [(p, ts(t), len(c), bytearray(c)) for p, t, c in ARCHIVES]
    return spark.createDataFrame(rows, "path STRING, modified_at TIMESTAMP, length BIGINT, content BINARY")


def test_scan_accepts_exact_names_only(archives):
    got = {r["path"] for r in src.archive_scan(archives).collect()}
    assert got == {"downloads/b1/odis_female_json.zip", "downloads/b2/odis_male_json.zip",
                   "downloads/b6/odis_male_json.zip", "downloads/b5/odis_female_json.zip"}


def test_members_are_every_file_of_each_readable_archive(archives):
    got = {(r["archive"], r["member"]): (r["size"], bytes(r["content"])) for r in src.archive_members(archives).collect()}
    female = {k[1] for k in got if k[0] == "downloads/b1/odis_female_json.zip"}
    assert female == {"1.json", "2.json", "README.txt", "sub/3.json", "EXTRA.JSON", "5.json"}
    assert not [k for k in got if k[0] == "downloads/b5/odis_female_json.zip"]
    assert got[("downloads/b2/odis_male_json.zip", "4.json")] == (len(FOUR.encode()), FOUR.encode())


def test_merge_later_archive_wins(archives):
    got = {r["member"]: (r["archive"], bytes(r["content"]).decode()) for r in src.merge_archives(archives).collect()}
    assert got == {
        "1.json": ("downloads/b2/odis_male_json.zip", ONE_REVISED),
        "2.json": ("downloads/b6/odis_male_json.zip", TWO),
        "4.json": ("downloads/b2/odis_male_json.zip", FOUR),
        "5.json": ("downloads/b1/odis_female_json.zip", "{broken"),
    }


def test_clashes_report_winner_and_sameness(archives):
    got = {r["member"]: (r["archives"], r["winner"], r["same_content"]) for r in src.archive_clashes(archives).collect()}
    assert got == {
        "1.json": (2, "downloads/b2/odis_male_json.zip", False),
        "2.json": (2, "downloads/b6/odis_male_json.zip", True),
    }


def test_archive_load_flattens_winners_and_rejects_unreadable(spark, archives, scratch):
    target = os.path.join(scratch, "balls")
    loads.archive_to_table(spark, archives, target, target + "-rejects")
    winners = spark.createDataFrame(
        [("archive/1.json", "1", ONE_REVISED), ("archive/2.json", "2", TWO), ("archive/4.json", "4", FOUR)],
        "path STRING, match_id STRING, content STRING",
    )
    expected = flatten.ball_by_ball(parse_files(winners).where("reason IS NULL")).collect()
    assert_same_rows(sinks.read_table(spark, target).collect(), expected)
    rejects = {(r["match_id"], r["reason"]) for r in sinks.read_rejects(spark, target + "-rejects").collect()}
    assert rejects == {("5", "malformed_json"), ("downloads/b5/odis_female_json.zip", "malformed_archive")}


def test_downloads_folder_reader(spark, scratch, archives):
    for path, _, content in ARCHIVES:
        full = os.path.join(scratch, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(content)
    folder = src.read_downloads_folder(spark, os.path.join(scratch, "downloads"))
    assert folder.count() == len(ARCHIVES)
    got = {r["member"]: bytes(r["content"]) for r in src.merge_archives(folder).collect()}
    want = {r["member"]: bytes(r["content"]) for r in src.merge_archives(archives).collect()}
    assert got["1.json"] == want["1.json"] and set(got) == set(want)


def test_damaged_member_leaves_the_others(spark):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("1.json", "a" * 5000)
        zf.writestr("2.json", TWO)
    # Deliberately corrupted for the test: the first member's compressed bytes are overwritten.
    data = bytearray(out.getvalue())
    data[36:44] = b"\xff" * 8
    table = spark.createDataFrame([("downloads/b1/odis_female_json.zip", bytes(data))], "path STRING, content BINARY")
    got = {r["member"]: r["error"] for r in src.unpack(table).collect()}
    assert got["2.json"] is None and got["1.json"].startswith("malformed_archive")
