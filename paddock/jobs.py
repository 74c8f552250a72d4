"""Runnable jobs over a raw archive folder: one function per job or report.

Every function takes ``(spark, archive_dir)``, where ``archive_dir`` holds one
Parquet table per raw feed (``raw_<feed>.parquet``, all deliveries, with a
``file_date`` column), and returns a DataFrame.

Jobs that load data write a lake under the session's shared folder
(``spark.checkpoint.dir``). Jobs on the loaded lake share one lake per archive and
session, built once by running every delivery in date order; jobs that start from
an empty lake get a fresh one. Analyses load none: their input is a view of the
deliveries with the rows that the lake's table would have.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.latest import latest_delivery_rows, report_join_per_delivery, reporting_as_of
from paddock.plans import (
    analysis, approx, careers, championship, forecast, history, laps, names, pace, pits, quality, race_table, scoring, tactics, views)
from paddock.plans import driver_skill as skill
from paddock.plans.ingest import DEFAULT_DATA_SOURCE, ingest_feed
from paddock.plans.lake import ALL_TABLES, Lake
from paddock.plans.pipeline import BATCH_STEPS, REPORTING_STEPS, Batch, compare_lakes, delivered_facts, load_all_deliveries as load_all
from paddock.plans.pipeline import run_batch as run_one_batch
from paddock.plans.reporting import rebuild_race_results
from paddock.plans.restate import restate_and_report
from paddock.session import scratch_dir
from paddock.sources.raw import ArchiveTables, latest_snapshot

_LOADED: dict[tuple[str, str, str], Lake] = {}
_LOCK = threading.Lock()


def new_lake(spark: SparkSession, label: str = "lake") -> Lake:
    """An empty lake in a new folder under the shared folder, with its own databases."""
    root = scratch_dir(spark, label)
    tag = uuid.uuid4().hex[:10]
    return Lake(spark, f"{root}/processed", f"{root}/presentation",
                f"racing_processed_{tag}", f"racing_presentation_{tag}")


def _shared_lake(spark: SparkSession, archive_dir: str, content: str, load: Callable[[Lake, ArchiveTables], object]) -> Lake:
    """The session's lake with this content of the archive, loaded on first use."""
    key = (spark.sparkContext.applicationId, archive_dir.rstrip("/"), content)
    with _LOCK:
        if key not in _LOADED:
            lake = new_lake(spark)
            lake.create_layers()
            load(lake, ArchiveTables(spark, archive_dir))
            _LOADED[key] = lake
        return _LOADED[key]


def loaded_lake(spark: SparkSession, archive_dir: str) -> Lake:
    """The lake after every delivery of the archive, built once per session."""
    return _shared_lake(spark, archive_dir, "all", load_all)


def _presentation_lake(spark: SparkSession, archive_dir: str) -> Lake:
    """The presentation layer after every delivery, without the feeds that it does not use."""
    return _shared_lake(spark, archive_dir, "presentation", partial(load_all, steps=REPORTING_STEPS))


def _standings_lake(spark: SparkSession, archive_dir: str) -> Lake:
    """Only the two standings after every delivery."""
    return _shared_lake(spark, archive_dir, "standings", views.load_standings)


def _source(spark: SparkSession, archive_dir: str) -> ArchiveTables:
    return ArchiveTables(spark, archive_dir)


def _latest_delivery(spark: SparkSession, archive_dir: str) -> str:
    return _source(spark, archive_dir).deliveries()[-1]


# ----- ingestion ---------------------------------------------------------------

def _ingest_snapshot(spark, archive_dir, feed, file_date=None, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    lake = new_lake(spark, f"ingest-{feed}")
    lake.create_layers()
    ingest_feed(lake, _source(spark, archive_dir), feed, file_date or _latest_delivery(spark, archive_dir),
                data_source)
    return lake.read(feed)


def _ingest_all_deliveries(spark, archive_dir, feed, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    lake = new_lake(spark, f"ingest-{feed}")
    lake.create_layers()
    source = _source(spark, archive_dir)
    for file_date in source.deliveries():
        ingest_feed(lake, source, feed, file_date, data_source)
    return lake.read(feed)


def ingest_circuits(spark, archive_dir, file_date=None, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load one delivery's circuits (default the latest) and return the stored table."""
    return _ingest_snapshot(spark, archive_dir, "circuits", file_date, data_source)


def ingest_races(spark, archive_dir, file_date=None, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load one delivery's races, with the combined start timestamp."""
    return _ingest_snapshot(spark, archive_dir, "races", file_date, data_source)


def ingest_constructors(spark, archive_dir, file_date=None, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load one delivery's constructors."""
    return _ingest_snapshot(spark, archive_dir, "constructors", file_date, data_source)


def ingest_drivers(spark, archive_dir, file_date=None, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load one delivery's drivers, with the flattened name."""
    return _ingest_snapshot(spark, archive_dir, "drivers", file_date, data_source)


def ingest_results(spark, archive_dir, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load every results delivery in date order, replacing delivered races."""
    return _ingest_all_deliveries(spark, archive_dir, "results", data_source)


def ingest_pit_stops(spark, archive_dir, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load every pit stop delivery in date order, replacing delivered races."""
    return _ingest_all_deliveries(spark, archive_dir, "pit_stops", data_source)


def ingest_lap_times(spark, archive_dir, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load every lap-chart delivery in date order, replacing delivered races."""
    return _ingest_all_deliveries(spark, archive_dir, "lap_times", data_source)


def ingest_qualifying(spark, archive_dir, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load every qualifying delivery in date order, replacing delivered races."""
    return _ingest_all_deliveries(spark, archive_dir, "qualifying", data_source)


# ----- the lake and the weekly batch -------------------------------------------

def create_lake_layers(spark, archive_dir) -> DataFrame:
    """Create both databases of the loaded lake (if missing), register every
    stored table, and count each table through SQL."""
    lake = loaded_lake(spark, archive_dir)
    lake.register_all()
    return lake.registered_counts()


def run_batch(spark, archive_dir, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Run the weekly batch for each delivery in date order on an empty lake and
    summarise the stored tables."""
    lake = new_lake(spark, "batch")
    source = _source(spark, archive_dir)
    for file_date in source.deliveries():
        run_one_batch(lake, source, file_date, data_source)
    return lake.table_summary()


def load_all_deliveries(spark, archive_dir, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Rebuild a lake from nothing with every delivery in date order; summarise it."""
    lake = new_lake(spark)
    return load_all(lake, _source(spark, archive_dir), data_source)


def rerun_after_failure(spark, archive_dir, stop_after: str = "race_results", file_date: str | None = None,
                        data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Stop the batch of delivery ``file_date`` (the latest if None) after
    ``stop_after``, re-run the whole batch and load what came later, and compare
    every table with an uninterrupted load."""
    source = _source(spark, archive_dir)
    dates = source.deliveries()
    last = file_date or dates[-1]
    earlier, later = [d for d in dates if d < last], [d for d in dates if d > last]
    lake = new_lake(spark, "rerun")
    lake.create_layers()
    for file_date in earlier:
        Batch(lake, source, file_date, data_source).run()
    steps = BATCH_STEPS[: BATCH_STEPS.index(stop_after) + 1]
    Batch(lake, source, last, data_source).run(steps)
    for date in [last, *later]:
        Batch(lake, source, date, data_source).run()
    return compare_lakes(lake, loaded_lake(spark, archive_dir))


def run_incomplete_delivery(spark, archive_dir, file_date: str = "2021-04-18", data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Run the weekly batch for a delivery that may lack fact files, after all earlier
    ones, and report what it brought per fact feed and what its table then holds."""
    source, lake = _source(spark, archive_dir), new_lake(spark, "incomplete")
    for date in [d for d in source.deliveries() if d < file_date] + [file_date]:
        run_one_batch(lake, source, date, data_source)
    return delivered_facts(lake, source, file_date)


def _copy_of_loaded(spark: SparkSession, archive_dir: str, label: str) -> Lake:
    """A lake of its own with the tables of the loaded one, for jobs that change it."""
    loaded, lake = loaded_lake(spark, archive_dir), new_lake(spark, label)
    lake.create_layers()
    for table in ALL_TABLES:
        lake.replace_table(loaded.read(table), table)
        lake.register(table)
    return lake


def withdraw_delivery(spark, archive_dir, file_date: str = "2021-05-09", data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Take one delivery back out of a lake that holds all, and report what changed."""
    source, lake = _source(spark, archive_dir), _copy_of_loaded(spark, archive_dir, "withdraw")
    return restate_and_report(lake, source, file_date, [d for d in source.deliveries() if d != file_date], data_source)


def load_late_delivery(spark, archive_dir, file_date: str = "2021-03-28", data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load one delivery after all others, and report what changed."""
    source, lake = _source(spark, archive_dir), new_lake(spark, "late")
    dates = source.deliveries()
    for date in [d for d in dates if d != file_date]:
        Batch(lake, source, date, data_source).run()
    return restate_and_report(lake, source, file_date, dates, data_source)


def race_analysis(spark, archive_dir, data_source=DEFAULT_DATA_SOURCE) -> DataFrame:
    """The analysis table after every delivery, each refreshing only the races it brought."""
    source, lake = _source(spark, archive_dir), new_lake(spark, "race-analysis")
    lake.create_layers()
    for file_date in source.deliveries():
        race_table.load_delivery(lake, source, file_date, data_source)
    return lake.read("race_analysis")


def sql_analysis_session(spark, archive_dir) -> DataFrame:
    """Make the loaded reporting tables and both dominance rankings usable by bare
    name in this session's SQL, and count the rows of each."""
    return analysis.open_sql_session(_presentation_lake(spark, archive_dir))


# ----- reporting layer -------------------------------------------------------------

def race_results(spark, archive_dir) -> DataFrame:
    """The reporting table after every delivery."""
    return _presentation_lake(spark, archive_dir).read("race_results")


def driver_standings(spark, archive_dir) -> DataFrame:
    """Stored driver standings after every delivery."""
    return _standings_lake(spark, archive_dir).read("driver_standings")


def constructor_standings(spark, archive_dir) -> DataFrame:
    """Stored constructor standings after every delivery."""
    return _standings_lake(spark, archive_dir).read("constructor_standings")


def race_results_full_refresh(spark, archive_dir) -> DataFrame:
    """Rebuild the whole reporting table from the results of every delivery with the latest
    snapshots, into a presentation layer of its own, and return it."""
    target = new_lake(spark, "refresh")
    target.replace_table(rebuild_race_results(partial(_processed, spark, archive_dir)), "race_results")
    return target.read("race_results")


def affected_seasons(spark, archive_dir, file_date=None) -> DataFrame:
    """Seasons a delivery (default the latest) touched: its reporting rows' years."""
    source = _source(spark, archive_dir)
    file_date = file_date or source.deliveries()[-1]
    rows = report_join_per_delivery(*(source.read(f, file_date) for f in
                                      ("results", "races", "circuits", "drivers", "constructors")))
    return rows.select("race_year").where(F.col("race_year").isNotNull()).distinct()


def race_results_as_of(spark, archive_dir, file_date=None) -> DataFrame:
    """The reporting table as loading the deliveries up to ``file_date`` (default
    the latest) would have stored it, computed from the raw feeds."""
    source = _source(spark, archive_dir)
    feeds = [source.read_all(f) for f in ("results", "races", "circuits", "drivers", "constructors")]
    rows = reporting_as_of(*feeds, file_date=file_date)
    return rows.withColumn("ingestion_date", F.current_timestamp()).select(
        "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
        "driver_nationality", "team", "grid", "fastest_lap", "points", "position", "file_date",
        "ingestion_date", "race_id")


def standings_drift_check(spark, archive_dir) -> DataFrame:
    """Stored driver standings against a recomputation over the fully refreshed
    reporting rows, per season."""
    return analysis.standings_drift(driver_standings(spark, archive_dir), rebuild_race_results(partial(_processed, spark, archive_dir)))


def reconcile_race_results(spark, archive_dir) -> DataFrame:
    """Per race, stored result rows against reporting rows."""
    return analysis.reconcile_race_results(_processed(spark, archive_dir, "results"), _reporting(spark, archive_dir))


# ----- analyses of the reporting layer ------------------------------------------

def _reporting(spark, archive_dir) -> DataFrame:
    return views.reporting_table(_source(spark, archive_dir))


def season_driver_standings(spark, archive_dir, year: int = 2020) -> DataFrame:
    return analysis.season_driver_standings(driver_standings(spark, archive_dir), year)


def dominant_drivers(spark, archive_dir, more_than: int = 50) -> DataFrame:
    return analysis.dominant_drivers(_reporting(spark, archive_dir), more_than)


def dominant_drivers_by_year(spark, archive_dir, top: int = 10, more_than: int = 50) -> DataFrame:
    return analysis.dominant_drivers_by_year(_reporting(spark, archive_dir), top, more_than)


def season_team_points(spark, archive_dir, year: int = 2018) -> DataFrame:
    return analysis.season_team_points(_reporting(spark, archive_dir), year)


def dominant_teams(spark, archive_dir, more_than: int = 100) -> DataFrame:
    return analysis.dominant_teams(_reporting(spark, archive_dir), more_than)


def dominant_teams_by_year(spark, archive_dir, top: int = 10, more_than: int = 100) -> DataFrame:
    return analysis.dominant_teams_by_year(_reporting(spark, archive_dir), top, more_than)


def season_champions(spark, archive_dir) -> DataFrame:
    return analysis.season_champions(driver_standings(spark, archive_dir))


def constructor_champions(spark, archive_dir) -> DataFrame:
    return analysis.constructor_champions(constructor_standings(spark, archive_dir))


def race_winners(spark, archive_dir) -> DataFrame:
    return analysis.race_winners(_reporting(spark, archive_dir))


def circuit_summary(spark, archive_dir) -> DataFrame:
    return analysis.circuit_summary(_reporting(spark, archive_dir))


def season_summary(spark, archive_dir) -> DataFrame:
    return analysis.season_summary(_reporting(spark, archive_dir), driver_standings(spark, archive_dir))


def cumulative_standings_by_round(spark, archive_dir) -> DataFrame:
    return analysis.cumulative_standings_by_round(_reporting(spark, archive_dir))


def driver_form_by_round(spark, archive_dir, window: int = analysis.FORM_WINDOW) -> DataFrame:
    """Points over each driver's last five races of the season, after every race."""
    return analysis.driver_form_by_round(_reporting(spark, archive_dir), window)


# ----- analyses of processed results and qualifying ------------------------------

def _processed(spark, archive_dir, table) -> DataFrame:
    return views.processed_table(_source(spark, archive_dir), table)


def _latest_raw(spark, archive_dir, feed) -> DataFrame:
    return latest_snapshot(_source(spark, archive_dir).read_all(feed))


def driver_career_summary(spark, archive_dir) -> DataFrame:
    return careers.driver_career_summary(_processed(spark, archive_dir, "results"),
                                         _processed(spark, archive_dir, "races"),
                                         _latest_raw(spark, archive_dir, "drivers").drop("file_date"))


def team_career_summary(spark, archive_dir) -> DataFrame:
    return careers.team_career_summary(_processed(spark, archive_dir, "results"),
                                       _processed(spark, archive_dir, "races"),
                                       _processed(spark, archive_dir, "constructors"))


def teammate_head_to_head(spark, archive_dir) -> DataFrame:
    return careers.teammate_head_to_head(_processed(spark, archive_dir, "results"),
                                         _processed(spark, archive_dir, "races"))


def grid_vs_finish(spark, archive_dir) -> DataFrame:
    return careers.grid_vs_finish(_processed(spark, archive_dir, "results"),
                                  _processed(spark, archive_dir, "races"))


def pole_conversion(spark, archive_dir) -> DataFrame:
    return careers.pole_conversion(_processed(spark, archive_dir, "results"))


def retirement_rates(spark, archive_dir) -> DataFrame:
    return careers.retirement_rates(_processed(spark, archive_dir, "results"),
                                    _processed(spark, archive_dir, "races"))


def points_streaks(spark, archive_dir) -> DataFrame:
    dates = _latest_raw(spark, archive_dir, "races").select(F.col("raceId").alias("race_id"), "date")
    return careers.points_streaks(_processed(spark, archive_dir, "results"), dates)


def constructor_reliability_by_circuit(spark, archive_dir) -> DataFrame:
    return careers.constructor_reliability_by_circuit(_processed(spark, archive_dir, "results"),
                                                      _processed(spark, archive_dir, "races"))


def retirement_causes(spark, archive_dir) -> DataFrame:
    """Unclassified entries per season and cause, from the raw feeds: the status
    texts come with each delivery but are not part of the lake."""
    results = _source(spark, archive_dir).read_all("results").filter(F.col("raceId").isNotNull())
    status = spark.read.parquet(f"{archive_dir}/raw_status.parquet")
    return careers.retirement_causes(latest_delivery_rows(results), _latest_raw(spark, archive_dir, "races"),
                                     latest_snapshot(status))


def standings_rescored(spark, archive_dir, scale=scoring.MODERN_SCALE) -> DataFrame:
    """Season standings as awarded and under one points scale."""
    return scoring.standings_rescored(_processed(spark, archive_dir, "results"), _processed(spark, archive_dir, "races"), scale)


def driver_dominance_network(spark, archive_dir) -> DataFrame:
    """Drivers of all eras, scored by whom they beat."""
    return scoring.driver_dominance_network(_processed(spark, archive_dir, "results"))


def qualifying_vs_race_pace(spark, archive_dir) -> DataFrame:
    return pace.qualifying_vs_race_pace(*[_processed(spark, archive_dir, t) for t in ("qualifying", "lap_times", "results")])


def stint_pace(spark, archive_dir) -> DataFrame:
    return pace.stint_pace(_processed(spark, archive_dir, "lap_times"), _processed(spark, archive_dir, "pit_stops"))


def podium_forecast(spark, archive_dir, first_season: int = 2016) -> DataFrame:
    """The chance of a podium for every start since ``first_season``, learned from earlier seasons."""
    return forecast.podium_forecast(_processed(spark, archive_dir, "results"), _processed(spark, archive_dir, "races"), first_season)


def title_chances(spark, archive_dir, season: int = 2021) -> DataFrame:
    """Each driver's chances in the season's championship, from the races held and those to come."""
    return championship.title_chances(_processed(spark, archive_dir, "results"), _processed(spark, archive_dir, "races"), season)


def driver_skill(spark, archive_dir) -> DataFrame:
    """What drivers of all seasons achieve apart from what their cars give them."""
    return skill.driver_skill(_processed(spark, archive_dir, "results"), _processed(spark, archive_dir, "races"))


def qualifying_gap_to_pole(spark, archive_dir) -> DataFrame:
    return careers.qualifying_gap_to_pole(_processed(spark, archive_dir, "qualifying"))


# ----- laps and pit stops ---------------------------------------------------------

def fastest_lap_per_race(spark, archive_dir) -> DataFrame:
    return laps.fastest_lap_per_race(_processed(spark, archive_dir, "lap_times"))


def lap_time_stats(spark, archive_dir) -> DataFrame:
    return laps.lap_time_stats(_processed(spark, archive_dir, "lap_times"))


def laps_led(spark, archive_dir) -> DataFrame:
    return laps.laps_led(_processed(spark, archive_dir, "lap_times"), _processed(spark, archive_dir, "races"))


def position_changes(spark, archive_dir) -> DataFrame:
    return laps.position_changes(_processed(spark, archive_dir, "lap_times"))


def gap_to_leader(spark, archive_dir) -> DataFrame:
    return laps.gap_to_leader(_processed(spark, archive_dir, "lap_times"))


def circuit_lap_records(spark, archive_dir) -> DataFrame:
    return laps.circuit_lap_records(_processed(spark, archive_dir, "lap_times"),
                                    _processed(spark, archive_dir, "races"))


def neutralised_phases(spark, archive_dir, factor: float = 1.2) -> DataFrame:
    """Phases of each race in which the whole field was slowed."""
    return tactics.neutralised_phases(_processed(spark, archive_dir, "lap_times"), factor)


def pit_stop_undercuts(spark, archive_dir, max_delay: int = 5) -> DataFrame:
    """Attempts to pass the car ahead by stopping before it."""
    return tactics.pit_stop_undercuts(_processed(spark, archive_dir, "lap_times"), _processed(spark, archive_dir, "pit_stops"), max_delay)


def pit_stop_summary(spark, archive_dir) -> DataFrame:
    return pits.pit_stop_summary(_processed(spark, archive_dir, "pit_stops"),
                                 _processed(spark, archive_dir, "results"))


def pit_stop_strategy(spark, archive_dir) -> DataFrame:
    return pits.pit_stop_strategy(_processed(spark, archive_dir, "pit_stops"),
                                  _processed(spark, archive_dir, "races"))


def fastest_pit_stop_per_race(spark, archive_dir) -> DataFrame:
    return pits.fastest_pit_stop_per_race(_processed(spark, archive_dir, "pit_stops"))


def pit_duration_parse_check(spark, archive_dir) -> DataFrame:
    return pits.pit_duration_parse_check(_source(spark, archive_dir).read_all("pit_stops"))


# ----- data quality -------------------------------------------------------------

def validate_delivery(spark, archive_dir, file_date=None) -> DataFrame:
    """Defect counts of one delivery (default the latest) per feed and check."""
    return quality.validate_delivery(_source(spark, archive_dir), file_date or _latest_delivery(spark, archive_dir))


def quarantine_bad_results(spark, archive_dir) -> DataFrame:
    """Load every results delivery without the rows that cannot be placed, and
    return the table that those rows went to, with the reason."""
    source, lake = _source(spark, archive_dir), new_lake(spark, "quarantine")
    lake.create_layers()
    path = f"{lake.processed_root}/quarantined_results"
    for file_date in source.deliveries():
        quality.ingest_results_with_quarantine(lake, source, file_date, path)
    return quality.read_quarantine(spark, path)


def orphan_results(spark, archive_dir) -> DataFrame:
    source = _source(spark, archive_dir)
    return quality.orphan_results(_processed(spark, archive_dir, "results"), source.read_all("races"),
                                  source.read_all("circuits"), source.read_all("drivers"),
                                  source.read_all("constructors"))


def duplicate_rows_report(spark, archive_dir) -> DataFrame:
    return quality.duplicate_rows_report(_source(spark, archive_dir))


def delivery_manifest(spark, archive_dir) -> DataFrame:
    return quality.delivery_manifest(_source(spark, archive_dir))


def correction_diff(spark, archive_dir) -> DataFrame:
    return quality.correction_diff(_source(spark, archive_dir).read_all("results"))


def dimension_changes(spark, archive_dir) -> DataFrame:
    return quality.dimension_changes(_source(spark, archive_dir))


def unparsable_race_times(spark, archive_dir) -> DataFrame:
    return quality.unparsable_race_times(_source(spark, archive_dir).read_all("races"))


def overdue_feeds(spark, archive_dir) -> DataFrame:
    """Races already held whose data are still missing, after each delivery."""
    return quality.overdue_feeds(_source(spark, archive_dir))


def misspelt_names(spark, archive_dir, max_edits: int = 1) -> DataFrame:
    """Driver and team names of any delivery that differ by a slip of spelling."""
    source = _source(spark, archive_dir)
    return names.misspelt_names(source.read_all("drivers"), source.read_all("constructors"), max_edits)


def dimension_history(spark, archive_dir) -> DataFrame:
    """Former names and nationalities of drivers and teams with their periods, kept up
    delivery by delivery, and the result rows that fall into each."""
    source, lake = _source(spark, archive_dir), new_lake(spark, "history")
    lake.create_layers()
    for file_date in source.deliveries():
        history.add_delivery(lake, source, file_date)
    return history.with_entries(lake.read("dimension_history"), _processed(spark, archive_dir, "results"), _latest_raw(spark, archive_dir, "races"))


def namesake_drivers(spark, archive_dir) -> DataFrame:
    return quality.namesake_drivers(_latest_raw(spark, archive_dir, "drivers"))


# ----- approximate statistics -------------------------------------------------------

def approx_lap_time_percentiles(spark, archive_dir) -> DataFrame:
    source = _source(spark, archive_dir)
    return approx.approx_lap_time_percentiles(source.read_all("lap_times"), _latest_raw(spark, archive_dir, "races"))


def approx_distinct_drivers(spark, archive_dir) -> DataFrame:
    source = _source(spark, archive_dir)
    return approx.approx_distinct_drivers(source.read_all("lap_times"), source.read_all("results"),
                                          _latest_raw(spark, archive_dir, "races"))


def approx_pit_duration_quantiles(spark, archive_dir) -> DataFrame:
    source = _source(spark, archive_dir)
    return approx.approx_pit_duration_quantiles(source.read_all("pit_stops"), source.read_all("results"),
                                                _latest_raw(spark, archive_dir, "races"))
