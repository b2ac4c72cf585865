"""Finding e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Strict patterns find the regular spellings. A semi-Markov conditional random field then reads what
the patterns left near digits and at-signs, and adds the looser spellings: phone numbers without a
plus sign, masked e-mail addresses, IPv6 addresses, cards with unusual separators. It is trained on
invented examples that this module writes by rule.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import semi_markov
from matchflow.llm.columns import free_name, ready_for_texts
from matchflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind as its place in KINDS, start and end in code points

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Digit runs are taken whole, so that a long run of digits costs one pass.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MASKED_DOT = re.compile(r"\s*[\[(]dot[\])]\s*", re.IGNORECASE)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _small_part(part: str) -> bool:
    """At most 255, whatever zeros lead it."""
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Matches of the strict patterns: leftmost and non-overlapping within a kind; those that fail
    their number check are dropped."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((0, start, last := m.end()))
        at = text.find("@", max(at + 1, last))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_small_part, m[0].split(".")))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


# What a candidate segment can look like. A segment's features are the places of those that hold.
_SHAPES = {
    "masked_email": re.compile(r"[\w.%+-]+ ?(?:@|[\[(]at[\])]) ?[\w-]+(?:\.[\w-]+)+", re.IGNORECASE | re.ASCII),
    "ipv6": re.compile(r"[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}", re.IGNORECASE),
    "phone_characters": re.compile(r"[+(]?[0-9][ ()./0-9-]*[0-9]"),
    "area_code": re.compile(r"(?:\+?[0-9]{1,3} ?)?\([0-9]{2,5}\).*"),
    "digits_only": re.compile(r"[0-9]+"),
    "date_or_time": re.compile(r"[0-9]{1,4}([-/.:])[0-9]{1,2}\1[0-9]{1,4}(?: [0-9:]+)?"),
    "four_by_four": re.compile(r"[0-9]{4}(?:[^0-9A-Za-z]{1,3}[0-9]{4}){3}"),
    "three_three_four": re.compile(r"(?:\+?[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ ./-]{1,2}[0-9]{3}[ ./-][0-9]{4}"),
    "international": re.compile(r"(?:\+|00)[1-9].*"),
    "has_letters": re.compile(r".*[^\W\d_].*", re.DOTALL),
}
_FEATURES = ["any", *_SHAPES, "card_length", "luhn_card", "phone_length", "two_tokens", "long", "phone_word", "full_phone_shape", "ipv6_groups"]
#: Cards, phone numbers and IPv6 addresses are shorter than this, with all their separators.
LONGEST_NUMBER = 120
_PLACE = {name: k for k, name in enumerate(_FEATURES)}
_PHONE_WORD = re.compile(r"(?:tel|phone|call|fax|mobile|cell)[.:]*", re.IGNORECASE)
_CHUNK = re.compile(r"\S+")
_EDGE = "\"'<>{}#*$%&|!?.,;:"


def segment_span(text: str, chunks: list[tuple[int, int]], start: int, end: int) -> tuple[int, int]:
    """Characters of some neighbouring chunks without the punctuation around them."""
    a, b = chunks[start][0], chunks[end - 1][1]
    while a < b and text[a] in _EDGE:
        a += 1
    while b > a and text[b - 1] in _EDGE:
        b -= 1
    return a, b


def segment_features(text: str, chunks: list[tuple[int, int]]) -> semi_markov.Features:
    def features(start: int, end: int) -> list[int]:
        a, b = segment_span(text, chunks, start, end)
        part = _MASKED_DOT.sub(".", text[a:b])
        # Only an address can be so long, so nothing else is looked for, and a long run is read few times.
        shapes = _SHAPES if b - a <= LONGEST_NUMBER else ("masked_email", "has_letters")
        digits = _digits(part) if b - a <= LONGEST_NUMBER else ""
        names = ["any", *[name for name in shapes if _SHAPES[name].fullmatch(part)]]
        if 13 <= len(digits) <= 19 and "has_letters" not in names:
            names += ["card_length"] + ["luhn_card"] * passes_luhn(digits)
        if 9 <= len(digits) <= 15:
            names.append("phone_length")
            names += ["full_phone_shape"] * bool({"area_code", "three_three_four", "international"} & set(names) and "phone_characters" in names)
        if "ipv6" in names and (part.count(":") == 7 or "::" in part) and len(digits) > 1:
            names.append("ipv6_groups")
        names += ["two_tokens"] * (end - start > 1) + ["long"] * (end - start > 4)
        if start and _PHONE_WORD.fullmatch(text[slice(*chunks[start - 1])]):
            names.append("phone_word")
        return [_PLACE[name] for name in names]

    return features


def invented_examples(count: int = 600, seed: int = 7) -> list[tuple[str, list[tuple[int, str]]]]:
    """Made-up training lines: words, numbers that are nobody's data, and labelled entities."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvwy") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        digits = rng.choice("3456") + number(14)
        digits += next(c for c in "0123456789" if passes_luhn(digits + c))
        return rng.choice(["  ", ".", "/"]).join(digits[k : k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        area, first, rest = number(3), number(3), number(4)
        return rng.choice([f"({area}) {first}-{rest}", f"{area}-{first}-{rest}", f"{area}.{first}.{rest}", f"1 ({area}) {first}-{rest}",
                           f"00{rng.randint(1, 99)} {area} {first}{rest}", f"+{rng.randint(1, 99)} {area} {first} {rest}"])

    entity = {
        0: lambda: f"{word()}{rng.choice([' [at] ', '[at]', ' (at) ', '(at)', ' @ '])}{word()}{rng.choice(['.', ' [dot] ', '[dot]'])}{word()}",
        1: lambda: rng.choice([":".join(f"{rng.randrange(4096, 65536):x}" for _ in range(8)), f"2001:db8::{rng.randrange(10, 65536):x}"]),
        2: card, 3: phone,
    }
    other = [lambda: number(rng.randint(1, 20)), lambda: f"{rng.randint(1900, 2099)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: f"{number(2)}:{number(2)}:{number(2)}",
             lambda: f"{number(2)}.{number(2)}", lambda: f'"{rng.getrandbits(96):x}"', lambda: f"{word()}{number(2)}", lambda: f"{number(1)}.{number(1)}.{number(2)}", lambda: f"{word()}@{word()}",
             lambda: f"{number(3)} {number(3)} {number(3)}", lambda: " ".join(number(4) for _ in range(4)), lambda: f"({number(4)}) {number(2)}", lambda: f"({number(1)})"]
    lines = []
    for _ in range(count):
        parts: list[tuple[int, str]] = [(-1, word())]
        for _ in range(rng.randint(1, 2)):
            kind = rng.choice([-1, -1, 0, 1, 2, 3])
            text = entity[kind]() if kind >= 0 else rng.choice(other)()
            if kind < 0 and 13 <= len(d := _digits(text)) <= 19 and passes_luhn(d):
                continue
            parts += [(kind, text + rng.choice(["", "", ",", "."])), (-1, word())]
        lines.append((" ".join(text for _, text in parts), parts))
    return lines


@lru_cache(maxsize=1)
def trained_weights() -> np.ndarray:
    sequences = []
    for text, parts in invented_examples():
        chunks = [m.span() for m in _CHUNK.finditer(text)]
        segments, at = [], 0
        for kind, part in parts:
            size = len(part.split())
            if kind >= 0:
                segments.append((at, at + size, kind))
            at += size
        if all(end - start <= semi_markov.MAX_TOKENS for start, end, _ in segments):
            sequences.append((len(chunks), segment_features(text, chunks), segments))
    return semi_markov.fit(sequences, len(_FEATURES), len(KINDS))


_MARK = re.compile(r"[0-9@]|[\[(](?:at|dot)[\])]", re.IGNORECASE)


def loose_spans(text: str, taken: list[Span], weights: np.ndarray) -> list[Span]:
    """What the random field finds outside `taken`. It reads runs of chunks with a digit or at-sign,
    with one more chunk on either side; anything else can't be personal data of these kinds."""
    found: list[Span] = []
    gap_start = 0
    for taken_start, taken_end in [*sorted((start, end) for _, start, end in taken), (len(text), len(text))]:
        if _MARK.search(text, gap_start, max(gap_start, taken_start)):
            chunks = [m.span() for m in _CHUNK.finditer(text, gap_start, taken_start)]
            near = {k + step for k, (a, b) in enumerate(chunks) if _MARK.search(text, a, b) for step in (-1, 0, 1)}
            run: list[tuple[int, int]] = []
            for k in range(len(chunks) + 1):
                if k in near and k < len(chunks):
                    run.append(chunks[k])
                elif run:
                    found += [(kind, *segment_span(text, run, start, end)) for start, end, kind in
                              semi_markov.decode(len(run), segment_features(text, run), weights)]
                    run = []
        gap_start = max(gap_start, taken_end)
    return found


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans of the strict patterns, and those that the random field adds; each by kind and start."""
    if not _MARK.search(text):
        return [], []
    strict = pattern_spans(text)
    return strict, loose_spans(text, strict, weights)


FOUND = "struct<strict:array<struct<kind:string,start:bigint,end:bigint>>,loose:array<struct<kind:string,start:bigint,end:bigint>>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def personal_data(text: Column) -> Column:
    """A `FOUND` struct for each text. Offsets count code points, ends are exclusive. Strict and loose
    spans never overlap. Null and empty texts have none."""
    weights = trained_weights()

    def find(texts: pa.Array) -> pa.Array:
        found = [find_spans(value.as_py() or "", weights) for value in texts]
        columns = [pa.array([[{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in sorted(row[k])]
                             for row in found], _SPANS) for k in range(2)]
        return pa.StructArray.from_arrays(columns, ["strict", "loose"])

    return F.arrow_udf(find, FOUND)(text)


def redact_text(text: str, weights: np.ndarray) -> str:
    """`text` with every span replaced by its kind in brackets; overlapping spans are replaced as one."""
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for spans in find_spans(text, weights) for kind, start, end in spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redacted(text: Column) -> Column:
    """Each text without its personal data. Null stays null."""
    weights = trained_weights()

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if value is None else redact_text(value, weights) for value in texts.to_pylist()], pa.string())

    return F.arrow_udf(redact, "string")(text)


def redact_documents(documents: DataFrame) -> DataFrame:
    """`documents` without the personal data in `text`. A column n_chars follows the new length."""
    ready_for_texts(documents.sparkSession)
    new = free_name(documents, "redacted")
    rows = documents.withColumn(new, redacted(F.col("text")))
    changed = {"text": F.col(new)}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col(new) == F.col("text"), F.col("n_chars")).otherwise(F.char_length(new).cast(kind))
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in documents.columns])


def _joined(spans: Column) -> Column:
    order = F.array(*map(F.lit, KINDS))
    by_kind = F.array_sort(spans, lambda a, b: F.when(a["kind"] == b["kind"], a["start"] - b["start"]).otherwise(
        F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])).cast("int"))
    return F.array_join(F.transform(by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Where every text of `documents` holds personal data: counts and digest of the strict spans, and
    all spans as kind:start:end."""
    ready_for_texts(spark)
    rows = read_table(spark, tables, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found.strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, KINDS), F.sha2(_joined(F.col("found.strict")), 256).alias("base_sha256"),
                       _joined(F.concat("found.strict", "found.loose")).alias("spans"))
