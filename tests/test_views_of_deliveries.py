"""Reports take their input from the deliveries and load no lake for it."""

import pytest

from paddock import jobs

from golden import write_archive

REPORTS = [
    "circuit_summary",
    "constructor_reliability_by_circuit",
    "constructor_champions",
    "constructor_standings",
    "circuit_lap_records",
    "cumulative_standings_by_round",
    "dimension_history",
    "dominant_drivers_by_year",
    "dominant_drivers",
    "dominant_teams",
    "dominant_teams_by_year",
    "driver_career_summary",
    "driver_dominance_network",
    "driver_form_by_round",
    "driver_skill",
    "driver_standings",
    "fastest_lap_per_race",
    "fastest_pit_stop_per_race",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_loads_no_lake(spark, scratch, monkeypatch, name):
    def load(*args, **kwargs):
        raise AssertionError("a report must not load a lake")

    monkeypatch.setattr(jobs, "load_all", load)
    getattr(jobs, name)(spark, write_archive(spark, scratch)).collect()
