"""Standings are summed up by one task per core, however many parts their input has."""

from paddock.jobs import new_lake
from paddock.plans.reporting import rebuild_standings


def test_many_parts_do_not_make_many_tasks(spark):
    parts = 8 * spark.sparkContext.defaultParallelism
    rows = [(2020, "Nation", f"Driver {n % 7}", f"Team {n % 3}", float(n), 1 + n % 5) for n in range(200)]
    race_results = spark.createDataFrame(
        rows, "race_year int, driver_nationality string, driver_name string, team string, points float, position int").repartition(parts)
    lake = new_lake(spark, "standings-tasks")
    lake.create_layers()
    spark.sparkContext.setJobGroup("standings-tasks", "both standings of one season")
    try:
        rebuild_standings(lake, [2020], race_results=race_results)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup("standings-tasks") for stage in status.getJobInfo(job).stageIds}
    tasks = [info.numCompletedTasks for info in map(status.getStageInfo, stages) if info]
    assert tasks.count(parts) == 1, tasks  # the rows are cached part by part, once
    teams = {row.team: row.total_points for row in lake.read("constructor_standings").collect()}
    assert teams == {f"Team {k}": float(sum(range(k, 200, 3))) for k in range(3)}
