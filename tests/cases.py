"""A small landing folder with one file per validation rule, odd but valid files, and names the
loader must skip. All teams, players and places are made up for the tests."""

from __future__ import annotations

import copy
import json

from helpers import doc, dumps


def _without(document: dict, *path: str) -> dict:
    d = copy.deepcopy(document)
    node = d
    for key in path[:-1]:
        node = node[key]
    del node[path[-1]]
    return d


def _set(document: dict, value, *path) -> dict:
    d = copy.deepcopy(document)
    node = d
    for key in path[:-1]:
        node = node[key]
    node[path[-1]] = value
    return d


BASE = doc()

# (match id, content, expected reason or None)
DOCUMENTS: list[tuple[str, str, str | None]] = [
    ("1000001", dumps(BASE), None),
    ("1000002", json.dumps(BASE, indent=2), None),
    ("1000003", json.dumps(_set(BASE, "Saint-Étienne-sur-Mer", "info", "city"), ensure_ascii=True), None),
    ("1000004", dumps(_set(BASE, None, "info", "city")), None),
    ("1000005", dumps(_without(BASE, "info", "event")), None),
    ("1000006", dumps(_set(BASE, "7", "info", "event", "match_number")), None),
    ("1000007", dumps(_set(BASE, {"result": "no result"}, "info", "outcome")), None),
    ("1000008", dumps(_set(BASE, {"winner": "Blue Herons", "by": {"runs": 5, "wickets": 3}}, "info", "outcome")), None),
    ("1000009", dumps(_set(BASE, [], "innings", 0, "overs", 1, "deliveries")), None),
    ("1000010", dumps(_set(BASE, [], "innings", 1, "overs")), None),
    ("1000011", dumps(_without(BASE, "innings", 0, "overs", 0, "deliveries", 0, "non_striker")), None),
    ("1000012", dumps(_without(BASE, "innings", 0, "overs", 0, "deliveries", 1, "runs")), None),
    ("1000013", dumps(_set(BASE, {"batter": 1, "extras": 0, "total": 3}, "innings", 0, "overs", 1, "deliveries", 0, "runs")), None),
    ("1000014", dumps(_set(BASE, " A Ames ", "innings", 0, "overs", 1, "deliveries", 0, "non_striker")), None),
    ("1000015", dumps(_set(BASE, {"name": "Harbour Cup"}, "info", "event")), None),
    ("1000016", dumps(_set(BASE, ["2024-03-02", "2024-03-01"], "info", "dates")), None),
    ("1000017", dumps(_set(BASE, {"winner": "Blue Herons", "by": {"wickets": 4}}, "info", "outcome")), None),
    ("1000018", dumps(_set(BASE, "2024-3-1", "info", "dates", 0)), None),
    ("1000019", dumps(_set(BASE, {"name": "Harbour Cup", "match_number": "12a"}, "info", "event")), None),
    ("1000020", dumps(_without(BASE, "innings", 1, "team")), None),
    # Rejected documents, one per rule.
    ("2000001", dumps(BASE)[:400], "malformed_json"),
    ("2000002", "", "malformed_json"),
    ("2000003", "﻿" + dumps(BASE), "malformed_json"),
    ("2000004", dumps(_set(BASE, {"winner": "Red Kites", "by": {"runs": "12"}}, "info", "outcome")), "malformed_json"),
    ("2000005", "[" + dumps(BASE) + "]", "malformed_json"),
    ("2000006", dumps(_without(BASE, "meta")), "missing_meta"),
    ("2000007", dumps(_set(BASE, None, "meta")), "missing_meta"),
    ("2000008", dumps(_without(BASE, "info")), "missing_info"),
    ("2000009", dumps(_set(BASE, [], "info", "dates")), "missing_date"),
    ("2000010", dumps(_without(BASE, "info", "dates")), "missing_date"),
    ("2000011", dumps(_set(BASE, {"match_number": 2}, "info", "event")), "missing_event_name"),
    ("2000012", dumps(_without(BASE, "info", "gender")), "missing_gender"),
    ("2000013", dumps(_without(BASE, "info", "outcome")), "missing_outcome"),
    ("2000014", dumps(_set(BASE, {"by": {"runs": 3}}, "info", "outcome")), "missing_outcome"),
    ("2000015", dumps(_set(BASE, {"winner": "Red Kites"}, "info", "outcome")), "missing_margin"),
    ("2000016", dumps(_set(BASE, {"winner": "Red Kites", "by": {}}, "info", "outcome")), "missing_margin"),
    ("2000017", dumps(_set(BASE, ["Red Kites"], "info", "teams")), "missing_teams"),
    ("2000018", dumps(_without(BASE, "innings")), "missing_overs"),
    ("2000019", dumps(_set(BASE, [], "innings")), "missing_overs"),
    ("2000020", dumps(_set(BASE, [], "innings", 0, "overs")), "missing_overs"),
    ("2000021", dumps(_without(BASE, "innings", 0, "overs", 1, "deliveries")), "missing_deliveries"),
    ("2000022", dumps(_set(BASE, None, "innings", 0, "overs", 1, "deliveries")), "missing_deliveries"),
    # Both meta and info missing: the first rule in order wins.
    ("2000023", dumps({"innings": BASE["innings"]}), "missing_meta"),
]

# Files in the folder that the loader does not read.
SKIPPED = [
    ("landing/README.txt", "not a match"),
    ("landing/3000001.JSON", dumps(BASE)),
    ("landing/sub/3000002.json", dumps(BASE)),
    ("landing/3000003.json.part", dumps(BASE)[:100]),
]


def landing_rows() -> list[tuple]:
    """(path, archive, landed_at, content) rows of the test landing folder."""
    rows = [(f"landing/{mid}.json", "odis_male_json.zip", "2024-03-05 10:00:00", content) for mid, content, _ in DOCUMENTS]
    rows += [(path, None, "2024-03-05 11:00:00", content) for path, content in SKIPPED]
    # An exact repeat of one row, a path that lands again with a revised document, and an older
    # landing listed after the newer one.
    rows.append(rows[0])
    revised = _set(BASE, {"winner": "Blue Herons", "by": {"wickets": 2}}, "info", "outcome")
    rows.append(("landing/1000002.json", "odis_male_json.zip", "2024-03-09 08:00:00", dumps(revised)))
    rows.append(("landing/1000003.json", "odis_male_json.zip", "2024-03-01 08:00:00", dumps(_without(BASE, "meta"))))
    # A leading underscore is still a candidate name.
    rows.append(("landing/_4000001.json", "odis_female_json.zip", "2024-03-06 09:30:00", dumps(_set(BASE, "female", "info", "gender"))))
    return rows


EXPECTED_REASONS = {mid: reason for mid, _, reason in DOCUMENTS} | {"_4000001": None}
