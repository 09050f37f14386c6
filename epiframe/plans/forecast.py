"""Forecast of each region's new positives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.series import day_values


def region_forecast(bulletins: DataFrame, cutoff: dt.date | None = None, days: int = 14, history: int = 28) -> DataFrame:
    """``region_code, day, forecast`` for the ``days`` after ``cutoff``, from bulletins up to it.

    The logarithm of new positives follows a curve over each region's last ``history`` bulletin days: its level and slope
    are the region's own, its bend is common to all regions, as waves slow down everywhere by the same measures.  A bend upwards isn't
    extended.  Weekdays differ by a factor, also common to all.  All of it comes from sums per region and per weekday.
    By default the cutoff is ``days`` before the latest bulletin.  A region with a single bulletin keeps its value, and no
    forecast exceeds ten times what the region has reported in that time.
    """
    reports = day_values(bulletins.select("region_code", F.to_date("reported_at").alias("day"), "reported_at", "new_positives"),
                         ["region_code"], "day", "reported_at", ["new_positives"])
    last = F.lit(cutoff) if cutoff else reports.agg(F.date_sub(F.max("day"), days)).scalar()
    newest = Window.partitionBy("region_code").orderBy(F.col("day").desc())
    known = (reports.where((F.col("day") <= last) & F.col("new_positives").isNotNull())
             .withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= history))
    week = lambda day: F.date_diff(day, last) / 7.0
    known = known.select("region_code", "day", week("day").alias("x"), F.ln(F.greatest("new_positives", F.lit(0)) + 0.5).alias("y"), "new_positives")

    mean = lambda value: F.avg(value)
    x, y = F.col("x"), F.col("y")
    sums = known.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("n"), mean(x).alias("x1"), mean(x * x).alias("x2"), mean(x**3).alias("x3"), mean(x**4).alias("x4"),
        mean(y).alias("y1"), mean(x * y).alias("xy"), mean(x * x * y).alias("x2y"), F.max("new_positives").alias("most"))
    spread = F.col("x2") - F.col("x1") ** 2
    slope = lambda xv, v: F.when(spread > 1e-9, (xv - F.col("x1") * v) / spread).otherwise(0.0)
    # What x squared and y have in common beyond each region's straight line gives the bend.
    line = slope(F.col("x3"), F.col("x2"))
    rest = F.col("x4") - F.col("x2") ** 2 - line * (F.col("x3") - F.col("x1") * F.col("x2"))
    common = F.col("x2y") - F.col("x2") * F.col("y1") - line * (F.col("xy") - F.col("x1") * F.col("y1"))
    everywhere = Window.partitionBy()
    bend = F.least(F.coalesce(F.try_divide(F.sum(F.col("n") * common).over(everywhere), F.sum(F.col("n") * rest).over(everywhere)), F.lit(0.0)), F.lit(0.0))
    curves = sums.withColumn("bend", bend).withColumn("slope", slope(F.col("xy"), F.col("y1")) - F.col("bend") * line)
    curves = curves.select("region_code", "bend", "slope", (F.col("y1") - F.col("slope") * F.col("x1") - F.col("bend") * F.col("x2")).alias("level"), "most")

    def curve(x: Column) -> Column:
        return F.col("level") + F.col("slope") * x + F.col("bend") * x * x

    weekdays = (known.join(curves, "region_code").groupBy(F.weekday("day").alias("weekday")).agg(F.avg(y - curve(x)).alias("weekday_effect")))
    ahead = curves.select("*", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days))).alias("day")).withColumn("weekday", F.weekday("day"))
    expected = F.exp(F.least(curve(week("day")) + F.coalesce("weekday_effect", F.lit(0.0)), F.ln(F.greatest("most", F.lit(1)) * 10.0)))
    return ahead.join(weekdays, "weekday", "left").select("region_code", "day", F.greatest(expected - 0.5, F.lit(0.0)).alias("forecast"))
