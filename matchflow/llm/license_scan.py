"""Finding licence texts by the digest of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings don't change what a licence
says, so they are normalised away. What remains is hashed and joined with the digests of known texts.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.license_texts import DIGESTS, known_texts
from matchflow.sources.tables import read_table

#: Spellings that licences treat as equal.
EQUIVALENT = (("licence", "license"), ("non commercial", "noncommercial"), ("sub license", "sublicense"), ("organisation", "organization"),
              ("merchantibility", "merchantability"), ("per cent", "percent"), ("copyright owner", "copyright holder"), ("attribution", "by"), ("https", "http"))

#: A line that states an owner or a year, and an "All rights reserved." on the next one. Licence wording
#: can begin a line with "copyright notice", "copyright holders" or a list item "(c)" too, and stays.
COPYRIGHT_LINES = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright)[ \t:,]*(?:(?i:\(c\)|by\b)|[©\[<{]|\d{4}"
    r"|(?!Holder|Owner|Notice|Licen[sc]e|Law|Act\b|Statement|Treat|Interest|Protection|Right)\p{Lu}\p{Ll})|(?i:\(c\))[ \t]*(?i:copyright|\d{4})|©)[^\n]*"
    # Possessive, so that a long run of spaces is read once and not split in every way.
    r"(?:\n\s*+[^\p{L}\p{N}\n]*+(?i:all rights reserved)[^\p{L}\p{N}\n]*+)?$")


def canonical(text: Column) -> Column:
    """`text` without copyright lines, in lower case, with single spaces for all else but letters and digits."""
    lines = F.regexp_replace(text, COPYRIGHT_LINES, "")
    words = F.trim(F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT:
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per canonical text: digest and license_id."""
    table = spark.createDataFrame(known_texts() if texts is None else texts, "license_id string, text string").select("license_id", digest(F.col("text")).alias("digest"))
    if texts is None:
        table = table.union(spark.createDataFrame([(k, found) for k, digests in DIGESTS.items() for found in digests], "license_id string, digest string"))
    return table.groupBy("digest").agg(F.min("license_id").alias("license_id"))


def licenses_in(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Licence texts in `documents` (doc_id, text): one row each with doc_id, part, place, license_id and digest.

    `part` says what equals a known text: the whole `text`, one `paragraph` of several (parted by blank
    lines) or one `line` of several; `place` counts from 0. Null and empty texts hold none. Rows with
    the same doc_id are scanned each on their own.
    """
    paragraphs = F.split("text", r"\n[ \t\r]*\n\s*")
    lines = F.split("text", "\n")
    several = lambda parts, name: F.when(F.size(parts) > 1, F.transform(parts, lambda text, k: F.struct(
        F.lit(name).alias("part"), k.cast("long").alias("place"), digest(text).alias("digest")))).otherwise(F.array())
    whole = F.array(F.struct(F.lit("text").alias("part"), F.lit(0).cast("long").alias("place"), digest(F.col("text")).alias("digest")))
    one_line = F.size(lines) == F.size(paragraphs)  # then each paragraph is a line
    parts = F.concat(whole, several(paragraphs, "paragraph"), F.when(~one_line, several(lines, "line")).otherwise(F.array()))
    found = documents.filter(F.col("text") != "").select("doc_id", F.explode(parts).alias("found")).select("doc_id", "found.*")
    return found.join(known, "digest").select("doc_id", "part", "place", "license_id", "digest")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence text and notice in `documents`."""
    return licenses_in(read_table(spark, tables, "documents").select("doc_id", "text"), known_digests(spark))
