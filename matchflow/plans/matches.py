"""Match-level analytics over the typed match header (one row per valid current match).

Header columns: match_id, match_date, match_city, event_name, match_number, gender, team_1, team_2,
winner_team, winned_by, margin_runs, margin_wickets. Names compare exactly as written; a NULL
group key forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.schema import HEADER_COLUMNS

_DAY_MICROS = 86_400_000_000


def venue_summary(balls: DataFrame) -> DataFrame:
    """Matches and average first-innings score per city, from the ball table of every innings.

    Every valid match has at least one first-innings row (validation requires a first innings
    with overs, and an empty over still gives a padded row), so one per-match aggregate over the
    ball table sees every match: the documents are parsed once and nothing is joined. Each match
    scores the sum of its first-innings totals, 0 when none is known.
    """
    first_innings_runs = F.coalesce(F.sum(F.when(F.col("innings") == 0, F.col("total_runs"))), F.lit(0))
    per_match = balls.groupBy("match_id", "match_city").agg(first_innings_runs.alias("first_innings_runs"))
    return per_match.groupBy("match_city").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("first_innings_runs").alias("first_innings_avg"),
    )


def event_summary(header: DataFrame) -> DataFrame:
    """Per event: matches, first and last match date, and distinct teams taking part.

    One aggregate over each match's two team slots: the first slot counts the match, and distinct
    non-null names count the teams, so the header is read once and nothing is joined.
    """
    slots = header.select("event_name", "match_date", F.posexplode(F.array("team_1", "team_2")).alias("slot", "team"))
    return slots.groupBy("event_name").agg(
        F.count(F.when(F.col("slot") == 0, F.lit(1))).alias("matches"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.count_distinct("team").alias("teams"),
    )


def _team_sides(header: DataFrame) -> DataFrame:
    """Each match once per distinct listed team, with the other listed team as opponent."""
    side = F.explode(
        F.array_distinct(
            F.array(
                F.struct(F.col("team_1").alias("team"), F.col("team_2").alias("opponent")),
                F.struct(F.col("team_2").alias("team"), F.col("team_1").alias("opponent")),
            )
        )
    )
    return header.select("match_id", "winner_team", "winned_by", side.alias("s")).select(
        "match_id", "winner_team", "winned_by", "s.team", "s.opponent"
    )


def team_results(header: DataFrame) -> DataFrame:
    """Played, won, lost and other results per team name."""
    decided = F.col("winned_by").isNotNull()
    won = decided & (F.col("winner_team") == F.col("team"))
    lost = decided & (F.col("winner_team") == F.col("opponent")) & (F.col("winner_team") != F.col("team"))
    return (
        _team_sides(header)
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count(F.when(won, F.lit(1))).alias("won"),
            F.count(F.when(lost, F.lit(1))).alias("lost"),
        )
        .withColumn("other", F.col("played") - F.col("won") - F.col("lost"))
    )


def head_to_head(header: DataFrame) -> DataFrame:
    """Results between each unordered pair of teams that met (code point order names the pair)."""
    decided = F.col("winned_by").isNotNull()
    return (
        header.where(F.col("team_1").isNotNull() & F.col("team_2").isNotNull() & (F.col("team_1") != F.col("team_2")))
        .withColumn("team_a", F.least("team_1", "team_2"))
        .withColumn("team_b", F.greatest("team_1", "team_2"))
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count(F.when(decided & (F.col("winner_team") == F.col("team_a")), F.lit(1))).alias("a_wins"),
            F.count(F.when(decided & (F.col("winner_team") == F.col("team_b")), F.lit(1))).alias("b_wins"),
        )
        .withColumn("others", F.col("matches") - F.col("a_wins") - F.col("b_wins"))
    )


def margin_summary(header: DataFrame) -> DataFrame:
    """How matches were won per gender: unit of the margin, its range and average."""
    unit = F.when(F.col("margin_wickets").isNotNull(), F.lit("wickets")).when(
        F.col("margin_runs").isNotNull(), F.lit("runs")
    )
    margin = F.coalesce(F.col("margin_wickets"), F.col("margin_runs"))
    return (
        header.select("gender", unit.alias("unit"), margin.alias("margin"))
        .groupBy("gender", "unit")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.min("margin").alias("min_margin"),
            F.max("margin").alias("max_margin"),
            F.avg("margin").alias("avg_margin"),
        )
    )


def matches_per_month(header: DataFrame) -> DataFrame:
    """Valid matches per calendar month of play and gender."""
    return (
        header.select(F.trunc("match_date", "month").alias("month"), "gender")
        .groupBy("month", "gender")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def days_between(day, ts):
    """Whole days from midnight UTC at the start of `day` to `ts`, rounded down."""
    micros = F.unix_micros(ts) - F.unix_date(day).cast("bigint") * F.lit(_DAY_MICROS)
    return F.floor(micros / F.lit(_DAY_MICROS)).cast("int")


def late_landings(header: DataFrame, min_days: int = 14) -> DataFrame:
    """Valid files that landed more than `min_days` whole days after the match date.

    `header` must carry the file's `landed_at` next to the header fields.
    """
    return (
        header.where(F.col("match_date").isNotNull())
        .select("match_id", "match_date", "landed_at")
        .withColumn("days_late", days_between(F.col("match_date"), F.col("landed_at")))
        .where(F.col("days_late") > min_days)
    )


def archive_gender(archive):
    return F.when(archive.contains("_female_"), F.lit("female")).when(archive.contains("_male_"), F.lit("male"))


def gender_mismatch(header: DataFrame) -> DataFrame:
    """Valid files whose gender differs from the gender named by their source archive.

    `header` must carry the file's `archive` column next to the header fields.
    """
    return (
        header.where(F.col("archive").isNotNull())
        .select("match_id", "archive", archive_gender(F.col("archive")).alias("archive_gender"), "gender")
        .where(F.col("archive_gender").isNotNull() & ~F.col("archive_gender").eqNullSafe(F.col("gender")))
    )


def winner_not_in_teams(header: DataFrame) -> DataFrame:
    """Decided matches whose winner is neither listed team, and whether case explains it."""
    w, a, b = F.col("winner_team"), F.col("team_1"), F.col("team_2")
    return header.where(
        F.col("winned_by").isNotNull() & ~F.coalesce(w == a, F.lit(False)) & ~F.coalesce(w == b, F.lit(False))
    ).select(
        "match_id",
        "winner_team",
        "team_1",
        "team_2",
        F.coalesce((F.lower(w) == F.lower(a)) | (F.lower(w) == F.lower(b)), F.lit(False)).alias("same_ignoring_case"),
    )


def multi_day_matches(valid: DataFrame) -> DataFrame:
    """Valid matches listing two or more dates; flags a first date after the earliest one."""
    from matchflow.functions.documents import iso_date

    dates = F.col("doc.info.dates")
    return (
        valid.where(F.size(dates) >= 2)
        .select(
            "match_id",
            F.size(dates).alias("days"),
            iso_date(F.get(dates, 0)).alias("first_date"),
            iso_date(F.array_min(dates)).alias("earliest_date"),
        )
        .withColumn("out_of_order", F.coalesce(F.col("first_date") > F.col("earliest_date"), F.lit(False)))
    )


def sample_matches(header: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of matches, drawn independently within each gender.

    Each match is kept when a hash of (seed, gender, match_id) falls below `fraction`; the draw
    depends only on the row, not on partitioning or task order, so reruns and retries agree.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("gender"), F.col("match_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return header.where(draw < F.lit(fraction)).select(*HEADER_COLUMNS)
