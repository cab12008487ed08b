"""Probable network outages: bursts of repair orders from several subscribers behind one device."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.logins import is_blank
from fieldops.functions.temporal import opening

GAP = dt.timedelta(minutes=60)


def joined_spans(spans: DataFrame, keys: tuple[str, ...], gap: dt.timedelta) -> DataFrame:
    """Spans (``start, end``) of one key that follow each other within ``gap``, joined into one.

    Spans of a key must not overlap.
    """
    order = Window.partitionBy(*keys).orderBy("start")
    late = F.col("start") > F.lag("end").over(order) + F.lit(gap)
    numbered = spans.withColumn("_new", F.coalesce(late, F.lit(True)).cast("int")).withColumn("_span", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_span")


def outage_incidents(worklist: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Per access device and incident: first and last opening, distinct orders and distinct subscribers.

    ``worklist`` holds worklist rows, repeats allowed.  Rows without a device or a login are left out.  An
    order belongs to the incident of the one opened before it if at most ``gap`` lies between; incidents
    may run past midnight.  Only incidents with two orders and two subscribers or more are returned.

    Openings are joined within each day first, and a day leaves few spans.  So no task ever holds all
    orders of a device, however many these are.
    """
    rows = worklist.where(~is_blank("hostname") & ~is_blank("final_login")).select(
        "hostname", F.col("data_abertura_os").alias("day"), opening().alias("opened_at"), "so", "final_login"
    )
    openings = rows.select("hostname", "day", F.col("opened_at").alias("start"), F.col("opened_at").alias("end")).distinct()
    incidents = joined_spans(joined_spans(openings, ("hostname", "day"), gap), ("hostname",), gap)
    by_day = incidents.select("*", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day"))
    members = rows.join(by_day, ["hostname", "day"]).where(F.col("opened_at").between(F.col("start"), F.col("end")))
    return (
        members.groupBy("hostname", F.col("start").alias("started_at"), F.col("end").alias("last_opened_at"))
        .agg(F.count_distinct("so").alias("orders"), F.count_distinct("final_login").alias("subscribers"))
        .where("orders >= 2 AND subscribers >= 2")
    )
