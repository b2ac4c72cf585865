"""Ready-to-run jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds one Parquet table per name: `match_files` (the landing folder listing with file
contents), `archives` (downloaded zip files), `index_pages` (fetched download pages), `load_log`
(earlier loads), `ball_rows` (the stored ball table) and `match_overs` (overs allotted to each match). Each job returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import flatten, validate
from matchflow.checkpoints import work_path
from matchflow.plans import (
    approx, changes, deliveries, dismissals, form, graphs, loads, matches, overlaps, players, prediction, profile, run_rates, stored, versions)
from matchflow.sources import archives, landing, pages, records
from matchflow.sources.landing import current_files
from matchflow.sources.tables import read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_files")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.valid_documents(current_files(_listing(spark, tables_dir)))


# Landing folder -------------------------------------------------------------------------------


def landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current landed files the loader reads, with landing time and size."""
    return landing.landing_scan(_listing(spark, tables_dir))


def latest_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each path landed and which landing is current."""
    return landing.latest_file_versions(_listing(spark, tables_dir))


def landing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, repeats and revisions landed per UTC day."""
    return landing.landing_volume(_listing(spark, tables_dir))


def validate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each current file loads, and the first reason it does not."""
    return validate.validate_documents(_listing(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected current files per reason."""
    return validate.reject_summary(_listing(spark, tables_dir))


# Flattening -----------------------------------------------------------------------------------


def ball_by_ball(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-innings deliveries of every valid current file, in the stored 16 columns."""
    return flatten.ball_by_ball(_valid(spark, tables_dir))


def ball_by_ball_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-innings deliveries with real types and a (match, innings, over, ball) key."""
    return flatten.ball_by_ball_typed(_valid(spark, tables_dir))


def ball_by_ball_all_innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of every innings, typed, with the batting team."""
    return flatten.ball_by_ball_all_innings(_valid(spark, tables_dir))


def match_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed header row per valid current match."""
    return flatten.match_header(_valid(spark, tables_dir))


def _all_innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.ball_by_ball_all_innings(_valid(spark, tables_dir))


def _header(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return flatten.match_header(_valid(spark, tables_dir), carry)


# Delivery analytics ---------------------------------------------------------------------------


def innings_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, extras, deliveries and overs of every innings of every valid current match."""
    return deliveries.innings_totals(_all_innings(spark, tables_dir))


def batter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career batting figures per batter."""
    return deliveries.batter_totals(_all_innings(spark, tables_dir))


def bowler_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bowling figures per bowler."""
    return deliveries.bowler_totals(_all_innings(spark, tables_dir))


def top_batters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest run scorers per gender, ties at the cut kept."""
    return deliveries.top_batters(_all_innings(spark, tables_dir))


def batting_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs scored while each pair of batters was at the crease together."""
    return deliveries.batting_pairs(_all_innings(spark, tables_dir))


def over_run_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average runs by over position and innings position."""
    return deliveries.over_run_profile(_all_innings(spark, tables_dir))


def cumulative_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running score after every delivery of every innings."""
    return deliveries.cumulative_score(_all_innings(spark, tables_dir))


def identical_delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the 16-column ball table of this load that occur more than once."""
    return deliveries.duplicate_rows(ball_by_ball(spark, tables_dir))


def player_team_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which batters batted for which team, and in how many matches."""
    return deliveries.player_team_roster(_all_innings(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player names written in more than one way."""
    return deliveries.name_variants(_all_innings(spark, tables_dir))


def runs_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose total differs from batter runs plus extras."""
    return deliveries.runs_mismatch(_all_innings(spark, tables_dir))


def empty_overs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overs recorded with no deliveries."""
    return deliveries.empty_overs(_all_innings(spark, tables_dir))


def bowler_wickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wickets credited to each bowler, per kind of dismissal."""
    return dismissals.bowler_wickets(dismissals.delivery_events(_valid(spark, tables_dir)))


def bowler_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs charged to each bowler per six legal deliveries."""
    return dismissals.bowler_economy(dismissals.delivery_events(_valid(spark, tables_dir)))


def partnerships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and deliveries of each partnership between falls of wicket."""
    return dismissals.partnerships(dismissals.delivery_events(_valid(spark, tables_dir)))


def innings_run_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, legal deliveries and run rate of every innings, with the chasing side's target."""
    return dismissals.innings_run_rate(dismissals.delivery_events(_valid(spark, tables_dir)))


def extras_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extras conceded in each innings, per kind (wides, noballs, byes, legbyes)."""
    return dismissals.extras_by_kind(dismissals.delivery_events(_valid(spark, tables_dir)))


# Match analytics ------------------------------------------------------------------------------


def venue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and average first-innings score per city."""
    return matches.venue_summary(_all_innings(spark, tables_dir))


def event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, date range and teams per event."""
    return matches.event_summary(_header(spark, tables_dir))


def team_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins, losses and other results per team."""
    return matches.team_results(_header(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results between every pair of teams that met."""
    return matches.head_to_head(_header(spark, tables_dir))


def margin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How matches were won per gender, with margin range and average."""
    return matches.margin_summary(_header(spark, tables_dir))


def matches_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid matches per month of play and gender."""
    return matches.matches_per_month(_header(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid files that landed more than 14 days after the match."""
    return matches.late_landings(_header(spark, tables_dir, ("landed_at",)))


def gender_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid files whose gender disagrees with their archive's name."""
    return matches.gender_mismatch(_header(spark, tables_dir, ("archive",)))


def winner_not_in_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided matches whose winner is neither listed team."""
    return matches.winner_not_in_teams(_header(spark, tables_dir))


def multi_day_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid matches listing more than one date."""
    return matches.multi_day_matches(_valid(spark, tables_dir))


def sample_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 10% sample of valid matches within each gender."""
    return matches.sample_matches(_header(spark, tables_dir))


def team_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams grouped into sets connected by matches played."""
    return graphs.team_groups(_header(spark, tables_dir))


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank ratings of teams over loser-to-winner edges."""
    return graphs.team_ratings(_header(spark, tables_dir))


def winner_from_first_innings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of whether the side batting first wins."""
    return prediction.winner_from_first_innings(_all_innings(spark, tables_dir))


# Sketches -------------------------------------------------------------------------------------


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per gender."""
    return approx.approx_distinct_players(_all_innings(spark, tables_dir))


def approx_innings_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile innings totals per innings position."""
    return approx.approx_innings_quantiles(deliveries.innings_totals(_all_innings(spark, tables_dir)))


def approx_heavy_batters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batters who faced at least 1% of all deliveries."""
    return approx.heavy_batters(_all_innings(spark, tables_dir))


# Profiling, archives and pages ----------------------------------------------------------------


def json_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths and JSON types of the current landed documents, with file counts."""
    return profile.json_schema_profile(current_files(_listing(spark, tables_dir)))


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded archives the loader accepts, by exact file name."""
    return archives.archive_scan(read_table(spark, tables_dir, "archives")).select(
        "path", "name", "modified_at", "length"
    )


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file member of each accepted archive."""
    return archives.archive_members(read_table(spark, tables_dir, "archives"))


def merge_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON members pooled into one landing set, the later archive winning a clash."""
    return archives.merge_archives(read_table(spark, tables_dir, "archives"))


def archive_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member names found in more than one accepted archive."""
    return archives.archive_clashes(read_table(spark, tables_dir, "archives"))


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first navigation link of every index page."""
    return pages.page_links(read_table(spark, tables_dir, "index_pages"))


def archive_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female and male archive links at the loader's element paths."""
    return pages.archive_links(read_table(spark, tables_dir, "index_pages"))


# Run rates and changes --------------------------------------------------------------------------


def required_run_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run rate the chasing side still needs after every ball."""
    return run_rates.required_run_rate(_valid(spark, tables_dir), read_table(spark, tables_dir, "match_overs"))


def event_net_run_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net run rate of each team in each event."""
    return run_rates.event_net_run_rate(_valid(spark, tables_dir), read_table(spark, tables_dir, "match_overs"))


def ball_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landed version of a match changed in the keyed ball table."""
    return changes.ball_table_changes(_listing(spark, tables_dir))


# Form and standings -----------------------------------------------------------------------------


def runs_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, deliveries and matches by event, city and gender, with every subtotal."""
    return form.runs_with_subtotals(ball_by_ball_all_innings(spark, tables_dir))


def batter_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batter's runs in the year before each match."""
    return form.batter_form(ball_by_ball_all_innings(spark, tables_dir))


def score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every individual score with its rank and percentile among all scores."""
    return form.score_ranks(ball_by_ball_all_innings(spark, tables_dir))


def winning_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's unbroken runs of wins."""
    return form.winning_streaks(match_header(spark, tables_dir))


def hat_tricks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bowlers who took wickets with three or more successive deliveries."""
    return form.hat_tricks(dismissals.delivery_events(_valid(spark, tables_dir)))


def event_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of events that run at the same time and need the same teams."""
    return overlaps.event_overlaps(match_header(spark, tables_dir))


def players_between_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated players active between any two months, from one stored summary per month."""
    path = work_path(spark, "month-summaries")
    players.store_summaries(ball_by_ball_all_innings(spark, tables_dir), path)
    return players.players_between(players.read_summaries(spark, path))


def united_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the match records of every fetched batch, and how many records fill them."""
    batches = records.fetched_batches(_listing(spark, tables_dir), read_table(spark, tables_dir, "archives"))
    return records.field_report(records.records(batches))


# Load log -------------------------------------------------------------------------------------


def skip_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current landed files no earlier load has taken."""
    return loads.skip_loaded(_listing(spark, tables_dir), read_table(spark, tables_dir, "load_log"))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing folder reconciled with the load log."""
    return loads.load_audit(_listing(spark, tables_dir), read_table(spark, tables_dir, "load_log"))


def version_at_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version of its file that each load took, and how many landed since."""
    return versions.version_at_load(_listing(spark, tables_dir), read_table(spark, tables_dir, "load_log"))


# Stored ball table ----------------------------------------------------------------------------


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ball_rows")


def stored_rows_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ball table in full."""
    return stored.stored_rows(_stored(spark, tables_dir))


def not_won_by_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored balls from matches not won by a runs margin."""
    return stored.not_won_by_runs(_stored(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored rows."""
    return stored.row_count(_stored(spark, tables_dir))


def stored_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that occur more than once."""
    return deliveries.duplicate_rows(_stored(spark, tables_dir))


def stored_rows_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and runs per first-listed team."""
    return stored.stored_rows_by_team(_stored(spark, tables_dir))


def stored_batter_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored balls and runs per batter."""
    return stored.stored_batter_runs(_stored(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL NULLs and text NULLs per stored column."""
    return stored.column_null_profile(_stored(spark, tables_dir))
