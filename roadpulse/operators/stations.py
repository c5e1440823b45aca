"""What the cleaned history tells about stations: congestion, weather and what to expect.

Input is ``history_observations`` with its ``source_file``; each source file is a station.
Time texts are read as local calendar times without a zone, so every day has 24 hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import CONGESTION_THRESHOLD
from roadpulse.sources.workspace import new_work_folder

# A time that is written in full. The calendar day is checked when it is converted.
FULL_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Hours of one station that one task looks at together, about a year.
PART_HOURS = 8192


def clock_hour(date_time: Column) -> Column:
    """Hours since 1970 of a time ``yyyy-MM-dd HH:mm:ss``; null for any other text."""
    day = F.unix_date(F.substring(date_time, 1, 10).try_cast("date")).cast("bigint")
    return F.when(date_time.rlike(FULL_TIME), day * 24 + F.substring(date_time, 12, 2).try_cast("int"))


def hour_text(hour: Column) -> Column:
    """``yyyy-MM-dd HH:00:00`` of a ``clock_hour``."""
    day = F.date_from_unix_date(F.floor(hour / 24).cast("int")).cast("string")
    return F.format_string("%s %02d:00:00", day, F.pmod(hour, F.lit(24)))


def timed(observations: DataFrame) -> DataFrame:
    """Observations with a real, fully written time, with their clock ``hour``."""
    return observations.withColumn("hour", clock_hour(F.col("date_time"))).where("hour is not null")


def congestion_episodes(observations: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Unbroken runs of hours with readings above ``threshold``, per station.

    Runs are first found within parts of a station's time. Only runs that touch the edge
    of their part can go on in the next one, at most two of each part, and only those are
    put together. So no task has to hold all the hours of a station.
    """
    hours = (
        timed(observations.where(F.col("traffic_volume") > threshold))
        .groupBy("source_file", "hour")
        .agg(F.count("*").alias("readings"), F.max("traffic_volume").alias("peak_volume"))
        .withColumn("part", F.floor(F.col("hour") / PART_HOURS))
    )

    def runs(rows: DataFrame, within: list[str], first: str, last: str) -> DataFrame:
        """Join rows that follow each other without a gap."""
        order = Window.partitionBy(*within).orderBy(first)
        new = F.coalesce(F.lag(last).over(order) + 1 != F.col(first), F.lit(True)).cast("int")
        numbered = rows.withColumn("new", new).withColumn("run", F.sum("new").over(order))
        return numbered.groupBy(*within, "run").agg(
            F.min(first).alias("first"),
            F.max(last).alias("last"),
            F.sum("readings").alias("readings"),
            F.max("peak_volume").alias("peak_volume"),
        )

    found = runs(hours, ["source_file", "part"], "hour", "hour")
    at_edge = (F.pmod("first", F.lit(PART_HOURS)) == 0) | (F.pmod(F.col("last") + 1, F.lit(PART_HOURS)) == 0)
    # Runs inside a part stay with it; those at an edge meet those of the other parts.
    found = found.withColumn("part", F.when(~at_edge, F.col("part"))).drop("run")
    return runs(found, ["source_file", "part"], "first", "last").select(
        "source_file",
        hour_text(F.col("first")).alias("start_hour"),
        hour_text(F.col("last")).alias("end_hour"),
        (F.col("last") - F.col("first") + 1).alias("hours"),
        "readings",
        "peak_volume",
    )


def hourly_series(observations: DataFrame, longest_gap: int = 24) -> DataFrame:
    """Mean volume per station and hour, with gaps of up to ``longest_gap`` hours filled.

    A filled hour has 0 ``readings`` and lies on the straight line between the hours
    around its gap. Longer gaps stay open. As only near hours matter to each other, a
    part of a station's time needs no more of the next one than its first hours, which
    are sent to both. So no task has to hold all the hours of a station.
    """
    hours = timed(observations).groupBy("source_file", "hour").agg(
        F.count("*").alias("readings"), F.avg("traffic_volume").alias("volume")
    )
    own_part, reach = F.floor(F.col("hour") / PART_HOURS), longest_gap + 1
    spread = hours.select(
        "*", own_part.alias("own_part"), F.explode(F.sequence(F.floor((F.col("hour") - reach) / PART_HOURS), own_part)).alias("part")
    )
    order = Window.partitionBy("source_file", "part").orderBy("hour")
    after = lambda name: F.lead(name).over(order)
    step, to_next = F.col("step"), F.col("next_hour") - F.col("hour")
    filled = F.when(to_next <= reach, to_next - 1).otherwise(0)
    return (
        spread.withColumns({"next_hour": after("hour"), "next_volume": after("volume")})
        .where("part = own_part")
        .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), filled)).alias("step"))
        .select(
            "source_file",
            hour_text(F.col("hour") + step).alias("hour"),
            F.when(step == 0, F.col("readings")).otherwise(0).alias("readings"),
            F.when(step == 0, F.col("volume"))
            .otherwise(F.col("volume") + (F.col("next_volume") - F.col("volume")) * step / to_next)
            .alias("volume"),
        )
    )


def unusual_readings(observations: DataFrame, fewest_peers: int = 10, times_spread: float = 5) -> DataFrame:
    """Readings far from the median of their station on that weekday at that hour.

    The spread is the median distance from that median. A reading is unusual when it is
    more than ``times_spread`` spreads away and has at least ``fewest_peers`` peers, itself
    included. Readings are first counted by volume, so both medians are exact however many
    readings a station has, and only the unusual volumes are looked up in the readings.
    """
    rows = timed(observations).withColumn("slot", F.pmod("hour", F.lit(7 * 24)))
    slot, volume = ["source_file", "slot"], F.col("traffic_volume").cast("double")
    # Slots without a station would be lost in joins on its name.
    same = lambda a, b, keys: a.join(b.toDF(*[f"_{c}" if c in keys else c for c in b.columns]), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    path = new_work_folder(observations.sparkSession, "volume-counts")
    rows.groupBy(*slot, "traffic_volume").agg(F.count("*").alias("times")).write.parquet(path)
    counts = observations.sparkSession.read.parquet(path)
    usual = counts.groupBy(*slot).agg(F.percentile(volume, 0.5, F.col("times")).alias("usual_volume"), F.sum("times").alias("peers"))
    away = F.abs(volume - F.col("usual_volume"))
    apart = same(counts, usual.where(F.col("peers") >= fewest_peers), slot).select(*counts.columns, "usual_volume", away.alias("away"))
    spread = apart.groupBy(*slot).agg(F.percentile("away", 0.5, F.col("times")).alias("spread"))
    unusual = same(apart, spread, slot).where(F.col("away") > times_spread * F.col("spread"))
    return same(rows, unusual.select(*slot, "traffic_volume", "usual_volume", "spread"), [*slot, "traffic_volume"]).select(
        "source_file", "line_no", "date_time", "traffic_volume", "usual_volume", "spread"
    )


def weather_effect(observations: DataFrame) -> DataFrame:
    """Volume of each weather condition against what is usual at the hours when it occurs.

    One pass over the observations gives a small table of hours and conditions, from which
    everything else follows.
    """
    hour = F.substring("date_time", 12, 2)
    cells = (
        observations.where(hour.rlike(r"\A[0-9]{2}\z"))
        .groupBy(hour.alias("hour"), "weather_main")
        .agg(F.sum("traffic_volume").alias("volume"), F.count("*").alias("readings"))
    )
    of_hour = Window.partitionBy("hour")
    usual = F.sum("volume").over(of_hour) / F.sum("readings").over(of_hour)
    return (
        cells.withColumn("expected", usual * F.col("readings"))
        .groupBy("weather_main")
        .agg(F.sum("readings").alias("readings"), F.sum("volume").alias("volume"), F.sum("expected").alias("expected"))
        .select(
            "weather_main",
            "readings",
            (F.col("volume") / F.col("readings")).alias("avg_volume"),
            (F.col("expected") / F.col("readings")).alias("expected_volume"),
            F.when(F.col("expected") != 0, F.col("volume") / F.col("expected")).alias("ratio"),
        )
    )


def volume_forecast(observations: DataFrame, cut: str = "2018-01-01 00:00:00", caution: int = 20) -> DataFrame:
    """Forecast the volume of every reading from ``cut`` on, from the readings before it.

    The forecast is the mean volume plus what the hour, the hour on that day of the week,
    the weather and the station add to it. Each of these is fitted to what the ones before
    leave unexplained, and is drawn towards 0 as if ``caution`` more readings had shown
    none. The readings before the cut are read once, into a table of sums. Without any
    there are no forecasts.
    """
    rows = timed(observations).select(
        *observations.columns, F.pmod("hour", F.lit(24)).alias("of_day"), F.pmod(F.floor(F.col("hour") / 24), F.lit(7)).alias("weekday")
    )
    effects = [["of_day"], ["of_day", "weekday"], ["weather_main"], ["source_file"]]
    path = new_work_folder(observations.sparkSession, "forecast-sums")
    learnt = rows.where(F.col("date_time") < cut).groupBy("of_day", "weekday", "weather_main", "source_file")
    learnt.agg(F.sum("traffic_volume").alias("volume"), F.count("*").alias("readings")).write.parquet(path)
    sums = observations.sparkSession.read.parquet(path)
    mean = sums.agg(F.sum("volume") / F.sum("readings")).first()[0]
    later = rows.where(F.col("date_time") >= cut).withColumn("forecast", F.lit(mean).cast("double"))
    if mean is None:
        later = later.limit(0)
    sums = sums.withColumn("forecast", F.lit(mean).cast("double"))
    for keys in effects:
        unexplained = F.sum(F.col("volume") - F.col("forecast") * F.col("readings"))
        effect = sums.groupBy(*keys).agg((unexplained / (F.sum("readings") + caution)).alias("effect"))
        add = lambda to: to.join(effect, keys, "left").withColumn(
            "forecast", F.col("forecast") + F.coalesce("effect", F.lit(0.0))
        ).drop("effect")
        sums, later = add(sums), add(later)
    return later.select("source_file", "line_no", "date_time", "traffic_volume", "forecast")


def traffic_trend(observations: DataFrame, days: int = 364) -> DataFrame:
    """Volume of each month against the same hours of the same stations ``days`` earlier."""
    hours = timed(observations).groupBy("source_file", "hour").agg(F.avg("traffic_volume").alias("volume"))
    earlier = hours.select("source_file", (F.col("hour") + days * 24).alias("hour"), F.col("volume").alias("earlier"))
    of_month = F.substring(hour_text(F.col("hour")), 1, 7)
    return (
        hours.join(earlier, ["source_file", "hour"])
        # One row per station and month, so that stations are counted without a second shuffle of the hours.
        .groupBy(of_month.alias("month"), "source_file")
        .agg(F.count("*").alias("hours"), F.sum("volume").alias("volume"), F.sum("earlier").alias("earlier"))
        .groupBy("month")
        .agg(
            F.sum("hours").alias("hours"),
            F.count("*").alias("stations"),
            (F.sum("volume") / F.sum("hours")).alias("avg_volume"),
            (F.sum("earlier") / F.sum("hours")).alias("earlier_volume"),
        )
        .withColumn("ratio", F.when(F.col("earlier_volume") != 0, F.col("avg_volume") / F.col("earlier_volume")))
    )
