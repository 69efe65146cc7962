"""Per-user features for click timing, frequency and regularity.

Bot accounts can heavily skew the log, so no step sorts or collects all of a user's raw clicks.
Clicks are pre-aggregated by user and day or hour, which spreads a hot key over hundreds of groups.
Window functions and medians then process at most one row per user for each hour in the period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions import click_times, clock
from clickcast.functions.numeric import (
    bucketize,
    count_stat_columns,
    count_stats,
    std_from_sums,
)
from clickcast.operators.cleaning import filter_clicks
from clickcast.operators.joins import join_skewed
from clickcast.period import Period

# Lower bounds of recency buckets 2, 3 and 4, in days since the last click.
RECENCY_EDGES = (7, 14, 21)
# Lower bounds of activity tiers 2 and 3, in active days.
TIER_EDGES = (2, 4)

DAY_PART_SHARES = {f"click_hours_{part:02d}": part for part in clock.DAY_PARTS}
HOURLY_STATS = count_stat_columns("hourly_events")
HOUR_KEY = ("usrid", "click_date", "hour")


def event_counts(log: DataFrame, period: Period) -> DataFrame:
    """Count each user's clicks, including duplicates, as ``n_events``."""
    return (
        filter_clicks(log, period).groupBy("usrid").agg(F.count("*").alias("n_events"))
    )


def with_event_counts(log: DataFrame, period: Period) -> DataFrame:
    """Add the user's total click count, ``n_events``, to each click."""
    totals = event_counts(log, period)
    clicks = filter_clicks(log, period).withColumn("split", F.spark_partition_id())
    salt = F.struct("occ_tim", "split")
    return join_skewed(clicks, totals, ["usrid"], "n_events", salt).drop("split")


def recency(log: DataFrame, period: Period) -> DataFrame:
    """Compute ``recency_days``, the days from each user's last click to the prediction date."""
    days = clock.days_until(F.max("occ_tim").cast("date"), period.as_of)
    return filter_clicks(log, period).groupBy("usrid").agg(days.alias("recency_days"))


def daily_counts(log: DataFrame, period: Period) -> DataFrame:
    """Return the click count and the first and last timestamps per user and active day."""
    click_date = F.col("occ_tim").cast("date").alias("click_date")
    return (
        filter_clicks(log, period)
        .groupBy("usrid", click_date)
        .agg(
            F.count("*").alias("n_events"),
            F.min("occ_tim").alias("first_tim"),
            F.max("occ_tim").alias("last_tim"),
        )
    )


def merge_daily_counts(days: DataFrame) -> DataFrame:
    """Merge a union of :func:`daily_counts` results into one row per user and day."""
    return days.groupBy("usrid", "click_date").agg(
        F.sum("n_events").alias("n_events"),
        F.min("first_tim").alias("first_tim"),
        F.max("last_tim").alias("last_tim"),
    )


def hourly_clicks(log: DataFrame, period: Period) -> DataFrame:
    """Return the click count and distinct click seconds (at most 3,600) per user and active hour.

    All time features can be computed exactly from this aggregate. Use :func:`merge_hourly_clicks`
    to combine aggregates from different parts of a log.
    """
    return (
        filter_clicks(log, period)
        .selectExpr(
            "bigint(usrid) AS usrid", "CAST(occ_tim AS timestamp_ntz) AS occ_tim"
        )
        .mapInArrow(
            partial(click_times.partial_hours, start=period.start),
            click_times.HOURLY_SCHEMA,
        )
        .repartition("usrid", "hour_no")
        .sortWithinPartitions("usrid", "hour_no")
        .mapInArrow(click_times.whole_hours, click_times.HOURLY_SCHEMA)
        .selectExpr(
            "usrid",
            f"DATE '{period.start}' + int(hour_no div 24) AS click_date",
            "hour_no % 24 AS hour",
            "n_events",
            "seconds",
        )
    )


def merge_hourly_clicks(hours: DataFrame) -> DataFrame:
    """Merge a union of a few :func:`hourly_clicks` results into one row per user and hour."""
    return hours.groupBy(*HOUR_KEY).agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("array_distinct(flatten(collect_list(seconds))) AS seconds"),
    )


def daily_gaps(hours: DataFrame) -> DataFrame:
    """Roll up :func:`hourly_clicks` by day, with statistics for the click gaps ending on each day.

    Gaps are measured in seconds, both within an hour and from the user's previous active hour.
    Clicks in the same second have a gap of zero. Each row also includes the :func:`with_day_gaps`
    columns and ``median_events``, the user's median click count per active day.
    """
    sorted_hours = hours.repartition("usrid").sortWithinPartitions(*HOUR_KEY)
    return sorted_hours.mapInArrow(click_times.days_of_hours, click_times.DAILY_SCHEMA)


def with_day_gaps(days: DataFrame) -> DataFrame:
    """Add the days since the user's previous active day and the streak length to each daily row."""
    window = Window.partitionBy("usrid").orderBy("click_date")
    streak_start = F.max(F.expr("IF(gap_days = 1, NULL, click_date)")).over(window)
    return days.withColumn(
        "gap_days", F.datediff("click_date", F.lag("click_date").over(window))
    ).withColumn("run_days", F.datediff("click_date", streak_start) + 1)


def _event_share(indicator: Column) -> Column:
    return F.sum(indicator * F.col("n_events")) / F.sum("n_events")


def _day_aggregates(
    period: Period, tier_edges: Sequence[int], median: str | None = None
) -> list[Column]:
    click_date = F.col("click_date")
    day_number = clock.day_number(click_date, period.start)
    n_days = F.count("*").cast("int")
    recency_days = clock.days_until(F.max(click_date), period.as_of)
    interval = F.coalesce(F.expr("int(floor(avg(gap_days)))"), F.min(day_number))
    return [
        F.expr("sum(n_events) AS n_events"),
        F.expr("ln(sum(n_events)) AS log_events"),
        *count_stats("n_events", "daily_events", bounded=True, median=median),
        n_days.alias("active_days"),
        bucketize(n_days, tier_edges).alias("tier"),
        F.avg(day_number).alias("active_day_mean"),
        F.stddev_samp(day_number).alias("active_day_std"),
        recency_days.alias("recency_days"),
        interval.alias("active_interval_days"),
        (recency_days - interval).alias("overdue_days"),
        _event_share(clock.is_weekend(click_date)).alias("weekend_share"),
        _event_share(clock.is_weekday(click_date)).alias("wednesday_share"),
        _event_share(clock.is_in_last_days(click_date, period.as_of)).alias(
            "last_days_share"
        ),
        F.expr("avg(gap_days) AS gap_days_mean"),
        F.expr("stddev_samp(gap_days) AS gap_days_std"),
        F.expr("min(gap_days) AS gap_days_min"),
        F.expr("max(gap_days) AS gap_days_max"),
        F.expr("max(run_days) AS longest_streak"),
        F.expr("max(run_days) / count(*) AS streak_share"),
    ]


def _second_gap_aggregates() -> list[Column]:
    n_gaps = "(sum(n_events) - 1)"
    return [
        F.expr(f"try_divide(sum(gap_sum), {n_gaps}) AS gap_seconds_mean"),
        std_from_sums(n_gaps, "sum(gap_sum)", "sum(gap_squares)").alias(
            "gap_seconds_std"
        ),
        F.expr("min(gap_min) AS gap_seconds_min"),
        F.expr("max(gap_max) AS gap_seconds_max"),
    ]


def day_features(
    days: DataFrame, period: Period, tier_edges: Sequence[int] = TIER_EDGES
) -> DataFrame:
    """Compute per-user features from :func:`daily_counts`. Spark prunes any unselected features.

    - Volume: ``n_events``, its logarithm ``log_events``, and ``daily_events_*`` over active days.
    - Frequency: ``active_days``, its ``tier``, and ``active_day_*`` over the active day numbers.
    - Recency: ``recency_days`` to the prediction date; ``active_interval_days``, the floored mean
      gap between active days (or the day number if there is only one); and their difference,
      ``overdue_days``.
    - Calendar: ``weekend_share``, ``wednesday_share`` and ``last_days_share`` of the clicks.
    - Regularity: ``gap_days_*`` between active days, ``longest_streak`` and ``streak_share``.
    """
    return (
        with_day_gaps(days).groupBy("usrid").agg(*_day_aggregates(period, tier_edges))
    )


def time_features(hours: DataFrame, period: Period) -> DataFrame:
    """Compute :func:`day_features` and inter-click ``gap_seconds_*`` from :func:`hourly_clicks`."""
    day_aggs = _day_aggregates(period, TIER_EDGES, median="max(median_events)")
    return daily_gaps(hours).groupBy("usrid").agg(*day_aggs, *_second_gap_aggregates())


def hour_features(hours: DataFrame) -> DataFrame:
    """Compute each user's click share by day part and click statistics over active hours."""
    indicators = {
        name: F.expr(f"int(part = {part})") for name, part in DAY_PART_SHARES.items()
    }
    return (
        hours.withColumn("part", clock.day_part(F.col("hour")))
        .groupBy("usrid")
        .agg(
            F.expr("sum(n_events) AS n_events"),
            *[
                _event_share(indicator).alias(name)
                for name, indicator in indicators.items()
            ],
            F.expr("count(*) AS active_hours"),
            *count_stats("n_events", "hourly_events", bounded=True),
        )
    )


def point_in_time_features(
    log: DataFrame, start: date, prediction_dates: Sequence[date]
) -> DataFrame:
    """Compute volume, recency and gap features as of each prediction date.

    The log is scanned once. Each gap is assigned to the day it ends on, so the rows before a
    prediction date contain exactly the data available at that time.
    """
    days = daily_gaps(hourly_clicks(log, Period(start, max(prediction_dates))))
    cutoff_dates = F.array(
        *[clock.date_literal(day) for day in sorted(set(prediction_dates))]
    )
    return (
        days.withColumn("as_of", F.explode(cutoff_dates))
        .withColumn("age", F.datediff("as_of", "click_date"))
        .filter("age > 0")
        .groupBy("as_of", "usrid")
        .agg(
            F.expr("sum(n_events) AS n_events"),
            F.expr("int(count(*)) AS active_days"),
            F.expr("min(age) AS recency_days"),
            _event_share(F.expr(f"int(age <= {clock.RECENT_DAYS})")).alias(
                "last_days_share"
            ),
            F.expr("max(n_events) AS daily_events_max"),
            *_second_gap_aggregates(),
        )
        .drop("gap_seconds_std", "gap_seconds_min")
    )


def get_latest_clicks(log: DataFrame, period: Period) -> DataFrame:
    """Return each user's latest click, with the number of clicks at that timestamp in ``n_tied``.

    Ties are broken by the greatest label, then touch code. Each input partition is first reduced
    to its latest clicks per user to keep the shuffle small.
    """
    window = Window.partitionBy("usrid", "split").orderBy(F.desc("occ_tim"))
    return (
        filter_clicks(log, period)
        .withColumn("split", F.spark_partition_id())
        .withColumn("place", F.rank().over(window))
        .filter("place = 1")
        .groupBy("usrid", "occ_tim")
        .agg(
            F.expr("count(*) AS n_tied"),
            F.expr("max(struct(evt_lbl, tch_typ)) AS click"),
        )
        .groupBy("usrid")
        .agg(F.expr("max(struct(occ_tim, n_tied, click)) AS latest"))
        .select("usrid", "latest.occ_tim", "latest.n_tied", "latest.click.*")
    )
