"""Links at fixed element paths of download index pages, read the way browsers read HTML."""

from __future__ import annotations

from matchflow.functions.html_tree import href_at, parse_html
from matchflow.sources import pages

# Made-up index pages: a tidy one, a sloppy one and a cut-short one.
ROWS = "".join(
    f"<tr><td>{fmt}<td>10 matches<td><ul><li><a href='/d/{fmt}_female_json.zip'>JSON</a>"
    f"<li><a href='/d/{fmt}_female_csv.zip'>CSV</a></ul><td><ul><li><a href='/d/{fmt}_male_json.zip'>JSON</a></ul>"
    for fmt in ["tests", "mdms", "t20s", "it20s", "odis", "odms"]
)
TIDY = (
    "<html><head><title>x</title></head><body><nav><ul><li><a href=\"/home\">Home</a></li>"
    "<li><a href=\"/more\">More</a></li></ul></nav><div id=\"main\"><div><table><tr><td>intro</td></tr></table>"
    f"<table><tbody>{ROWS}</tbody></table></div></div></body></html>"
)
SLOPPY = (
    "<HTML><BODY><NAV><UL><LI><A HREF='/Start'>Start<LI><A href='/next'>Next</UL></NAV>"
    f"<DIV ID='main'><DIV><TABLE><TR><TD>intro</TABLE><TABLE>{ROWS.upper()}</TABLE></DIV></DIV>"
)
NO_NAV = "<html><body><div id='main'><div><table><tr><td>only</table></div></div>"
CUT = TIDY[: TIDY.index("odis_male") - 20]


def test_tree_paths_in_python():
    nav = [("html", 1), ("body", 1), ("nav", 1), ("ul", 1), ("li", 1), ("a", 1)]
    assert href_at(parse_html(TIDY), nav) == "/home"
    assert href_at(parse_html(SLOPPY), nav) == "/Start"
    assert href_at(parse_html(NO_NAV), nav) is None
    assert href_at(parse_html(""), nav) is None


def test_page_jobs(spark):
    df = spark.createDataFrame(
        [(1, "u1", TIDY), (2, "u2", SLOPPY), (3, "u3", NO_NAV), (4, "u4", CUT)],
        "page_id BIGINT, url STRING, html STRING",
    )
    assert {r["page_id"]: r["href"] for r in pages.page_links(df).collect()} == {
        1: "/home", 2: "/Start", 3: None, 4: "/home"
    }
    links = {r["page_id"]: (r["female_href"], r["male_href"]) for r in pages.archive_links(df).collect()}
    assert links == {
        1: ("/d/odis_female_json.zip", "/d/odis_male_json.zip"),
        2: ("/D/ODIS_FEMALE_JSON.ZIP", "/D/ODIS_MALE_JSON.ZIP"),
        3: (None, None),
        4: ("/d/odis_female_json.zip", None),
    }
