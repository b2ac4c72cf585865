"""Column expressions over one parsed match document.

Everything here is a native Spark expression (no Python on executors), so a plan built from these
functions stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchflow.schema import CORRUPT_COLUMN, DOCUMENT_SCHEMA, JSON_OPTIONS

# Rejection reasons, in the order the checks run; a document gets the first one that applies.
REASONS: list[str] = [
    "malformed_json",
    "missing_meta",
    "missing_info",
    "missing_date",
    "missing_event_name",
    "missing_gender",
    "missing_outcome",
    "missing_margin",
    "missing_teams",
    "missing_overs",
    "missing_deliveries",
]

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_TEXT = r"^-?[0-9]+\z"


def _is(value: Column, *types: str) -> Column:
    """Whether a JSON value is absent, null or of one of the given types."""
    return value.isNull() | F.schema_of_variant(value).isin("VOID", *types)


def _all(values: Column, test: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.forall(values, test), F.lit(True))


def _is_text(value: Column) -> Column:
    return _is(value, "STRING")


def _well_typed(doc: Column) -> Column:
    """Whether a document has text wherever the loader reads text. The match number may be a number too."""
    info = doc["info"]
    text = [info["city"], info["gender"], info["event"]["name"], info["outcome"]["winner"], info["outcome"]["result"]]
    number = info["event"]["match_number"]
    players = lambda ball: _is_text(ball["batter"]) & _is_text(ball["bowler"]) & _is_text(ball["non_striker"])
    innings = lambda i: _is_text(i["team"]) & _all(i["overs"], lambda over: _all(over["deliveries"], players))
    return (
        reduce(Column.__and__, map(_is_text, text)) & (_is(number, "STRING", "BIGINT", "DOUBLE") | F.schema_of_variant(number).startswith("DECIMAL"))
        & _all(info["dates"], _is_text) & _all(info["teams"], _is_text) & _all(doc["innings"], innings)
    )


def _plain_info(info: Column) -> Column:
    """The match information with its text as STRING."""
    texts = lambda values: F.transform(values, lambda value: value.cast("string"))
    text = lambda parent, *names: [parent[name].cast("string").alias(name) for name in names]
    event, outcome = info["event"], info["outcome"]
    return F.when(info.isNotNull(), F.struct(
        texts(info["dates"]).alias("dates"), texts(info["teams"]).alias("teams"), *text(info, "city", "gender"),
        F.when(event.isNotNull(), F.struct(*text(event, "name", "match_number"))).alias("event"),
        F.when(outcome.isNotNull(), F.struct(*text(outcome, "winner", "result"), outcome["by"].alias("by"))).alias("outcome")))


def parse_document(content: Column) -> Column:
    """Parse document text, once, into a struct of meta, info and innings; NULL for text that isn't one well-typed document.

    Team and player names inside `innings` stay VARIANT values that hold text.
    """
    found = F.from_json(F.concat(F.lit('{"d":['), content, F.lit('],"e":1}')), DOCUMENT_SCHEMA, JSON_OPTIONS)

    def document(found: Column) -> Column:
        doc = F.get(found["d"], 0)
        one = found[CORRUPT_COLUMN].isNull() & (F.size(found["d"]) == 1) & (found["e"] == 1)
        return F.when(one & doc.isNotNull() & _well_typed(doc), F.struct(
            doc["meta"].alias("meta"), _plain_info(doc["info"]).alias("info"), doc["innings"].alias("innings")))

    # Inside the array, every use of `found` is the same value, not a copy of the parse.
    return F.get(F.transform(F.array(found), document), 0)


def _empty(arr: Column) -> Column:
    return arr.isNull() | (F.size(arr) == 0)


def reject_reason(doc: Column) -> Column:
    """First failing check of a parsed document, or NULL when it loads.

    A JSON null counts as an absent key, because struct parsing cannot tell them apart.
    """
    info = doc.getField("info")
    event = info.getField("event")
    outcome = info.getField("outcome")
    margin = outcome.getField("by")
    first_overs = F.get(doc.getField("innings"), 0).getField("overs")
    return (
        F.when(doc.isNull(), F.lit("malformed_json"))
        .when(doc.getField("meta").isNull(), F.lit("missing_meta"))
        .when(info.isNull(), F.lit("missing_info"))
        .when(_empty(info.getField("dates")), F.lit("missing_date"))
        .when(event.isNotNull() & event.getField("name").isNull(), F.lit("missing_event_name"))
        .when(info.getField("gender").isNull(), F.lit("missing_gender"))
        .when(
            outcome.isNull()
            | (outcome.getField("winner").isNull() & outcome.getField("result").isNull()),
            F.lit("missing_outcome"),
        )
        .when(
            outcome.getField("winner").isNotNull()
            & (margin.isNull() | (margin.getField("runs").isNull() & margin.getField("wickets").isNull())),
            F.lit("missing_margin"),
        )
        .when(
            info.getField("teams").isNull() | (F.size(info.getField("teams")) < 2),
            F.lit("missing_teams"),
        )
        .when(_empty(doc.getField("innings")) | _empty(first_overs), F.lit("missing_overs"))
        .when(
            F.exists(first_overs, lambda o: o.isNull() | o.getField("deliveries").isNull()),
            F.lit("missing_deliveries"),
        )
    )


def iso_date(text: Column) -> Column:
    """A YYYY-MM-DD text as a DATE; NULL for any other shape or an impossible day."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def integer_text(text: Column) -> Column:
    """Text holding a whole number as INT; NULL for anything else."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def header_fields(doc: Column) -> list[Column]:
    """The typed match header of a valid document.

    Text stays exactly as written. The margin prefers wickets, and is only given with a winner.
    """
    info = doc.getField("info")
    event = info.getField("event")
    outcome = info.getField("outcome")
    winner = outcome.getField("winner")
    by_wickets = outcome.getField("by").getField("wickets")
    by_runs = outcome.getField("by").getField("runs")
    has_winner = winner.isNotNull()
    margin_wickets = F.when(has_winner, by_wickets)
    margin_runs = F.when(has_winner & by_wickets.isNull(), by_runs)
    winned_by = F.coalesce(
        F.concat(margin_wickets.cast("string"), F.lit(" wickets")),
        F.concat(margin_runs.cast("string"), F.lit(" runs")),
    )
    date_text = F.get(info.getField("dates"), 0)
    number_text = event.getField("match_number")
    return [
        iso_date(date_text).alias("match_date"),
        date_text.alias("match_date_text"),
        info.getField("city").alias("match_city"),
        event.getField("name").alias("event_name"),
        integer_text(number_text).alias("match_number"),
        number_text.alias("match_number_text"),
        info.getField("gender").alias("gender"),
        F.get(info.getField("teams"), 0).alias("team_1"),
        F.get(info.getField("teams"), 1).alias("team_2"),
        F.coalesce(winner, outcome.getField("result")).alias("winner_team"),
        winned_by.alias("winned_by"),
        margin_runs.alias("margin_runs"),
        margin_wickets.alias("margin_wickets"),
    ]
