"""What drivers achieve themselves, apart from what their cars give them.

A result's share of the race's best score is modelled as base + skill of the driver + worth
of the car (a team's car of one season). Drivers who change teams, and teammates who differ,
tell the two apart.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.latest import distinct_rows


def result_shares(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per distinct result with a season, driver and team: its points over the most points of
    any such result of the race. Races in which nobody scored are left out."""
    seasons = races.where("race_year IS NOT NULL").select("race_id", "race_year").dropDuplicates(["race_id"])
    rows = (distinct_rows(results).where("driver_id IS NOT NULL AND constructor_id IS NOT NULL").join(seasons, "race_id")
            .select("race_id", "race_year", "driver_id", "constructor_id", F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points")))
    best = rows.groupBy("race_id").agg(F.max("points").alias("best")).where("best > 0")
    return rows.join(best, "race_id").withColumn("share", F.col("points") / F.col("best"))


def driver_skill(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver: entries, mean_share and skill.

    The values minimise the squared errors over all results plus the squares of all skills
    and cars' worths. Each of these squares enters the fit as one more observation, of 0.
    Results of one driver in one car count as their mean with a weight, so the fit reads one
    row per driver and car however many races there are. Spark's driver holds one number per
    driver and car, as for any linear model.
    """
    cells = (result_shares(results, races).groupBy("driver_id", "race_year", "constructor_id")
             .agg(F.count("*").alias("entries"), F.avg("share").alias("share")).checkpoint())
    driver, car = F.concat(F.lit("driver "), "driver_id"), F.concat_ws(" ", F.lit("car"), "race_year", "constructor_id")
    observed = cells.select(F.array(F.lit("base"), driver, car).alias("terms"), "share", F.col("entries").cast("double").alias("weight"))
    drivers = cells.groupBy("driver_id").agg(
        F.sum("entries").alias("entries"), (F.sum(F.col("share") * F.col("entries")) / F.sum("entries")).alias("mean_share"))
    alone = [cells.select(F.array(term).alias("terms"), F.lit(0.0).alias("share"), F.lit(1.0).alias("weight")).distinct() for term in (driver, car)]
    if cells.isEmpty():
        return drivers.withColumn("skill", F.lit(0.0))
    training = observed.union(alone[0]).union(alone[1])
    terms = CountVectorizer(inputCol="terms", outputCol="vector", vocabSize=2**31 - 1).fit(training)
    model = LinearRegression(featuresCol="vector", labelCol="share", weightCol="weight", predictionCol="skill",
                             fitIntercept=False, solver="l-bfgs", maxIter=2000, tol=1e-14).fit(terms.transform(training))
    return model.transform(terms.transform(drivers.withColumn("terms", F.array(driver)))).select("driver_id", "entries", "mean_share", "skill")
