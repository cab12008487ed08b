"""Reports over the worklist and its snapshots for the people who supervise analysts and crews."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.codes import int_code_text
from fieldops.functions.logins import is_blank
from fieldops.functions.temporal import opening
from fieldops.operators.sequencing import number_rows


def review_progress(worklist: DataFrame) -> DataFrame:
    """Per snapshot day and region: orders on the worklist, orders reviewed, orders commented.

    ``reviewed`` counts rows whose flag is true; ``commented`` counts rows whose comment is not
    NULL and not blank.  Orders without a region form their own NULL group.  The counts are
    combined on the map side, so a hot region is never gathered into one task.
    """
    return worklist.groupBy("snapshot_date", "Regional").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("analisado"), F.lit(1))).alias("reviewed"),
        F.count(F.when(~is_blank("comentario"), F.lit(1))).alias("commented"),
    )


def signal_health_by_region(enriched: DataFrame, regions: DataFrame) -> DataFrame:
    """Per snapshot day and region: orders, orders with both signal levels, median levels.

    ``enriched`` holds ``so``, ``onu_rx`` and ``olt_rx`` (text, ``N/A`` when unavailable) and
    ``regions`` the stored rows' ``so``, ``snapshot_date`` and ``Regional``.  Levels that are
    not numbers count as unavailable.  The medians are approximate percentiles, mergeable
    sketches that are combined on the map side, so a hot region is never gathered into one task.
    """
    onu = F.col("onu_rx").try_cast("double")
    olt = F.col("olt_rx").try_cast("double")
    rows = regions.select("so", "snapshot_date", "Regional").join(
        enriched.select("so", onu.alias("_onu"), olt.alias("_olt")), "so", "inner"
    )
    return rows.groupBy("snapshot_date", "Regional").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_onu").isNotNull() & F.col("_olt").isNotNull(), F.lit(1))).alias("with_signal"),
        F.percentile_approx("_onu", 0.5, 10_000).alias("median_onu_rx"),
        F.percentile_approx("_olt", 0.5, 10_000).alias("median_olt_rx"),
    )


def repeat_repairs(worklist: DataFrame, window_days: int = 30) -> DataFrame:
    """Repair orders whose subscriber already had repair orders in the preceding days.

    ``worklist`` holds repair worklist rows (``so``, ``final_login``, ``data_abertura_os``),
    repeats allowed.  For each distinct order with a non-blank login, ``prior_repairs`` is the
    number of distinct repair orders of the same login opened in the ``window_days`` days
    before the order's day (the day itself excluded); only orders with at least one are
    returned.

    Orders are first reduced to distinct (login, day, order) rows and then to one count per
    login and day, both combined on the map side; the window then runs over at most one row
    per login and day, so a login with very many orders never forms a large group.
    """
    orders = (
        worklist.where(~is_blank("final_login") & F.col("data_abertura_os").isNotNull())
        .select(F.col("final_login").alias("login"), F.col("data_abertura_os").alias("day"), "so")
        .distinct()
    )
    per_day = orders.groupBy("login", "day").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_day_number", F.unix_date("day")
    )
    earlier = Window.partitionBy("login").orderBy("_day_number").rangeBetween(-window_days, -1)
    prior = per_day.withColumn("prior_repairs", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    hits = prior.where(F.col("prior_repairs") > 0).select("login", "day", "prior_repairs")
    return orders.join(hits, ["login", "day"], "inner").select(
        "so", F.col("login").alias("final_login"), F.col("day").alias("data_abertura_os"),
        F.col("prior_repairs").cast("bigint").alias("prior_repairs"),
    )


def technician_workload(worklist: DataFrame) -> DataFrame:
    """Per run date, contractor and technician: distinct repair orders, and how many are finished.

    ``worklist`` holds worklist rows with their ``run_date``, repeats allowed.  An order counts as
    finished if any of its rows in the group has a finishing time.  A missing contractor or
    technician is a group of its own.  Rows are first reduced to one per order, then counted; both
    steps combine on the map side, so a large crew is never gathered into one task.
    """
    crew = ("run_date", "empresa", "tecnico")
    orders = worklist.groupBy(*crew, "so").agg(F.count("data_finalizacao_os").alias("_finishes"))
    return orders.groupBy(*crew).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_finishes") > 0).alias("finished")
    )


def unreviewed_backlog(worklist: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Stored orders not reviewed ``days`` days or more after their snapshot day, oldest first.

    An order is reviewed only if its flag is true; a comment alone does not count.  ``position``
    numbers the whole result by snapshot day, then order number.
    """
    waiting = worklist.where(
        ~F.coalesce("analisado", F.lit(False)) & (F.col("snapshot_date") <= F.lit(as_of - dt.timedelta(days=days)))
    ).select(
        "snapshot_date", "so", F.date_diff(F.lit(as_of), "snapshot_date").alias("days_waiting"),
        "Regional", "empresa", "tecnico", "comentario", "usuario",
    )
    numbered = number_rows(waiting, [F.col("snapshot_date").asc(), F.col("so").asc()])
    return numbered.select("position", *waiting.columns)


def outdated_snapshot_orders(worklist: DataFrame, current: DataFrame) -> DataFrame:
    """Stored orders whose status or finishing time is no longer that of the order's current state.

    ``current`` holds the most recently observed change of each order.  A missing value equals a
    missing value and differs from any other.
    """
    stored = worklist.select(
        "snapshot_date", "so",
        F.col("status_os").alias("stored_status"), F.col("data_finalizacao_os").alias("stored_finish"),
    )
    now = current.select(
        "so", F.col("status_os").alias("current_status"), F.col("data_finalizacao_os").alias("current_finish"),
        "observed_at",
    )
    same = F.col("stored_status").eqNullSafe(F.col("current_status")) & F.col("stored_finish").eqNullSafe(
        F.col("current_finish")
    )
    return stored.join(now, "so").where(~same).select(
        "snapshot_date", "so", "stored_status", "current_status", "stored_finish", "current_finish", "observed_at"
    )


def repair_times(worklist: DataFrame, target: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per region and reported cause: orders, finished ones, share done in time, and the median wait.

    An order's wait runs from its opening to its finish; of several rows in a group the shortest counts,
    and a finish before the opening counts as none.  ``on_time`` is the share of all orders, finished or
    not, whose wait is at most ``target``.  ``median_hours`` is the time within which half of all orders
    were finished, or NULL if fewer were.  A missing region or cause is a group of its own.

    The median is looked for among counts: first the hour of waiting that holds it, then its place
    there.  So a group with very many orders is never sorted in one task.
    """
    group = ("Regional", "causa")
    wait = F.unix_micros(F.col("data_finalizacao_os").cast("timestamp")) - F.unix_micros(opening().cast("timestamp"))
    orders = worklist.groupBy(*group, "so").agg(F.min(F.when(wait >= 0, wait)).alias("_wait"))
    hours = orders.withColumn("_hour", F.floor(F.col("_wait") / 3_600_000_000)).groupBy(*group, "_hour").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_wait") <= target // dt.timedelta(microseconds=1)).alias("_on_time")
    )
    summed = hours.groupBy(*group).agg(
        F.sum("_n").alias("orders"), F.coalesce(F.sum(F.when(F.col("_hour").isNotNull(), F.col("_n"))), F.lit(0)).alias("finished"),
        F.sum("_on_time").alias("_on_time"),
    )
    same = lambda a, b: a["Regional"].eqNullSafe(b["Regional"]) & a["causa"].eqNullSafe(b["causa"])
    # The hour in which the middle order was finished, and its place among that hour's orders.
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_hour")) - F.col("_n")
    reached = hours.where("_hour IS NOT NULL").withColumn("_before", before).alias("h")
    place = F.ceil(F.col("s.orders") / 2) - F.col("h._before")
    middle = reached.join(summed.alias("s"), F.col("h.Regional").eqNullSafe(F.col("s.Regional")) & F.col("h.causa").eqNullSafe(F.col("s.causa"))).where(
        place.between(1, F.col("h._n"))
    ).select("h.Regional", "h.causa", F.col("h._hour").alias("_middle"), place.alias("_place"))
    there = orders.join(middle, same(orders, middle) & (F.floor(orders["_wait"] / 3_600_000_000) == middle["_middle"])).select(
        orders["Regional"], orders["causa"], "_wait", "_place", F.row_number().over(
            Window.partitionBy(orders["Regional"], orders["causa"]).orderBy("_wait")
        ).alias("_at"),
    ).where("_at = _place")
    return summed.join(there, same(summed, there), "left").select(
        summed["Regional"], summed["causa"], "orders", "finished", (F.col("_on_time") / F.col("orders")).alias("on_time"),
        (F.col("_wait") / 3_600_000_000).alias("median_hours"),
    )


def chance_of_at_least(affected: int, subscribers: int, share: float) -> float:
    """Probability that at least ``affected`` of ``subscribers`` are hit if each is with probability ``share``."""
    if affected <= 0 or share >= 1:
        return 1.0
    if share <= 0:
        return 0.0
    odds = share / (1 - share)

    def tail(first: int, step: int) -> float:
        """The sum of all terms from ``first`` on, away from the largest one."""
        term = math.exp(
            math.lgamma(subscribers + 1) - math.lgamma(first + 1) - math.lgamma(subscribers - first + 1)
            + first * math.log(share) + (subscribers - first) * math.log1p(-share)
        )
        total, k = 0.0, first
        while 0 <= k <= subscribers and term > total * 1e-17:
            total += term
            term *= (subscribers - k) / (k + 1) * odds if step > 0 else k / (subscribers - k + 1) / odds
            k += step
        return total

    if affected > subscribers * share:
        return min(1.0, tail(affected, 1))
    return max(0.0, 1.0 - tail(affected - 1, -1))


def faulty_boxes(golden: DataFrame, worklist: DataFrame) -> DataFrame:
    """Per distribution box: subscribers, those with a repair order, and how likely chance alone gives so many.

    ``golden`` holds one network record per login.  Active subscribers behind a known device are counted;
    a box is a device with a feeder and a box number, either of which may be missing.  ``chance`` is
    small where a box has more affected subscribers than the average share of all boxes explains.
    """
    types = {f.name: f.dataType for f in golden.schema.fields}
    active = golden.where((F.col("status_plano_usuario") == "ATIVO") & F.col("hostname").isNotNull() & ~is_blank("login"))
    hit = worklist.select(F.col("final_login").alias("login"), F.lit(1).alias("_hit")).distinct()
    box = ["hostname", *[int_code_text(c, types[c], c).alias(c) for c in ("primaria", "caixa")]]
    boxes = active.join(hit, "login", "left").groupBy(*box).agg(
        F.count(F.lit(1)).alias("subscribers"), F.count("_hit").alias("affected")
    )
    share = boxes.agg((F.sum("affected") / F.sum("subscribers")).alias("_share"))

    @F.pandas_udf("double")
    def chance(affected: pd.Series, subscribers: pd.Series, share: pd.Series) -> pd.Series:
        return pd.Series([chance_of_at_least(*x) for x in zip(affected, subscribers, share)], dtype=float)

    # One row with the share joins all boxes.
    return boxes.join(F.broadcast(share)).select(*boxes.columns, chance("affected", "subscribers", "_share").alias("chance"))
