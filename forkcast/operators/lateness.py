"""Deliveries that arrive after others with a later event time.

That takes the latest event time among all earlier arrivals of a feed: a
running maximum over the whole feed. It is found in parallel, from coarse to
fine: over the maxima of hours, over those of the seconds in each hour, and over
the arrival times in each second. No task sorts a feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.operators.joins import join_checked


def deliveries(feed: str, arrivals: DataFrame, rows: DataFrame, key: str, event_time: str) -> DataFrame:
    """One row for each arrival whose ``key`` has a row in the feed, with that row's event time.

    Redelivered copies of a row share its event time; each arrival is a
    delivery of its own.
    """
    events = rows.groupBy(key).agg(F.max(event_time).alias("event_time"))
    return arrivals.join(events, key).select(F.lit(feed).alias("feed"), F.col(key).alias("event_id"), "arrived_at", "event_time")


def latest_before(delivered: DataFrame) -> DataFrame:
    """For each ``feed`` and ``arrived_at`` the latest event time that arrived strictly earlier, as ``before``."""
    times = delivered.groupBy("feed", "arrived_at").agg(F.max("event_time").alias("latest"))
    levels = {"hour": F.date_trunc("hour", "arrived_at"), "second": F.date_trunc("second", "arrived_at")}
    times = times.select("*", *[column.alias(name) for name, column in levels.items()])
    seconds = times.groupBy("feed", "hour", "second").agg(F.max("latest").alias("latest"))
    hours = seconds.groupBy("feed", "hour").agg(F.max("latest").alias("latest"))

    def earlier(rows: DataFrame, within: list[str], order: str) -> DataFrame:
        frame = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        known = [F.col("before")] if "before" in rows.columns else [F.lit(None).cast("timestamp")]
        return rows.withColumn("before", F.greatest(*known, F.max("latest").over(frame))).drop("latest")

    by_hour = earlier(hours, ["feed"], "hour")
    by_second = earlier(seconds.join(by_hour, ["feed", "hour"]), ["feed", "hour"], "second").drop("hour")
    by_time = earlier(times.drop("hour").join(by_second, ["feed", "second"]), ["feed", "second"], "arrived_at")
    return by_time.select("feed", "arrived_at", "before").filter(F.col("before").isNotNull())


def late_deliveries(delivered: DataFrame) -> DataFrame:
    """The deliveries that came after one with a later event time, and by how many microseconds they lag behind the latest.

    Arrivals at the same time are not late for one another. Many deliveries
    may share an arrival time: their join splits such keys.
    """
    moment = F.struct("feed", "arrived_at").alias("moment")
    before = latest_before(delivered).select(moment, "before")
    placed = join_checked(delivered.select("*", moment), before, "moment")
    late = placed.filter(F.col("before") > F.col("event_time"))
    delay = F.unix_micros("before") - F.unix_micros("event_time")
    return late.select("feed", "event_id", "arrived_at", "event_time", delay.alias("delay_us"))


# Reference SQL (DuckDB dialect) over the two feeds and their arrival tables.
LATE_DELIVERIES_SQL = """
WITH delivered AS (
  SELECT 'request' AS feed, request_id AS event_id, arrived_at, requested_at AS event_time
  FROM request_arrivals JOIN user_requests USING (request_id)
  UNION ALL
  SELECT 'submission', submission_id, arrived_at, submitted_at
  FROM submission_arrivals JOIN (SELECT DISTINCT submission_id, submitted_at FROM submitted_ratings) USING (submission_id)),
running AS (
  SELECT *, max(event_time) OVER (PARTITION BY feed ORDER BY arrived_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS before
  FROM delivered)
SELECT feed, event_id, arrived_at, event_time, epoch_us(before) - epoch_us(event_time) AS delay_us
FROM running WHERE before > event_time
"""
