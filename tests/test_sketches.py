"""Approximate distinct counts stay within 5% of exact, and daily sketches merge into monthly ones."""

from pyspark.sql import functions as F

from cumulus.functions.dates import month_start, utc_date
from cumulus.operators import activity
from cumulus.plans import web


def test_within_five_percent(spark, sf001, odd):
    for base in (sf001, odd):
        ev = spark.read.parquet(f"{base}/web_events.parquet").where("user_id IS NOT NULL AND event_time IS NOT NULL")
        exact = ev.where("host IS NOT NULL").groupBy(month_start(utc_date("event_time")).alias("month"), "host").agg(
            F.countDistinct("user_id").alias("x"), F.count(F.lit(1)).alias("n")
        )
        got = web.host_monthly_visitors_approx(spark, base).join(exact, ["month", "host"], "full")
        worst = got.select(F.max(F.abs(F.col("approx_visitors") / F.col("x") - 1)), F.count_if(F.col("n") != F.col("num_hits"))).first()
        assert worst[0] <= 0.05 and worst[1] == 0
        daily = ev.groupBy(utc_date("event_time").alias("date")).agg(F.countDistinct("user_id").alias("x"))
        got = web.daily_active_users_approx(spark, base).join(daily, "date", "full")
        assert got.select(F.max(F.abs(F.col("approx_users") / F.col("x") - 1))).first()[0] <= 0.05


def test_daily_sketches_merge_into_months(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/web_events.parquet").where("user_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL")
    ev = ev.select(utc_date("event_time").alias("day"), "host", "user_id").withColumn("month", month_start("day"))
    daily = activity.distinct_sketches(ev, ["month", "day", "host"], "user_id")
    merged = activity.merge_sketches(daily, ["month", "host"]).select("month", "host", activity.sketch_estimate().alias("m"))
    direct = activity.distinct_sketches(ev, ["month", "host"], "user_id").select("month", "host", activity.sketch_estimate().alias("d"))
    j = merged.join(direct, ["month", "host"])
    assert j.count() == direct.count() and j.where("m <> d").count() == 0
