"""Download index pages: finding links at the loader's fixed element paths.

Pages are parsed on executors, a batch of pages per Arrow transfer, with a forgiving HTML tree
(see `matchflow.functions.html_tree`); only the extracted links come back to the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from matchflow.deploy import ensure_on_executors
from matchflow.functions.html_tree import href_at, parse_html

# /html/body/nav/ul/li[1]/a: the first link of the first navigation list.
NAV_LINK = [("html", 1), ("body", 1), ("nav", 1), ("ul", 1), ("li", 1), ("a", 1)]

# From the element with id "main": div[1]/table[2]/tbody/tr[5], then td[3] (female) or td[4]
# (male), then ul/li[1]/a.
ARCHIVE_ROW = [("div", 1), ("table", 2), ("tbody", 1), ("tr", 5)]
FEMALE_LINK = [*ARCHIVE_ROW, ("td", 3), ("ul", 1), ("li", 1), ("a", 1)]
MALE_LINK = [*ARCHIVE_ROW, ("td", 4), ("ul", 1), ("li", 1), ("a", 1)]


def _nav_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        hrefs = [href_at(parse_html(html), NAV_LINK) for html in pages["html"]]
        yield pd.DataFrame({"page_id": pages["page_id"], "href": hrefs})


def _archive_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        female, male = [], []
        for html in pages["html"]:
            main = parse_html(html).find_id("main")
            female.append(href_at(main, FEMALE_LINK))
            male.append(href_at(main, MALE_LINK))
        yield pd.DataFrame({"page_id": pages["page_id"], "female_href": female, "male_href": male})


def page_links(pages: DataFrame) -> DataFrame:
    """One row per page: the href of its first navigation link, NULL when there is none."""
    ensure_on_executors(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(_nav_links, "page_id BIGINT, href STRING")


def archive_links(pages: DataFrame) -> DataFrame:
    """One row per page: the female and male archive links at the loader's element paths."""
    ensure_on_executors(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(
        _archive_links, "page_id BIGINT, female_href STRING, male_href STRING"
    )
