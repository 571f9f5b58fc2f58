"""The on-time reports, each a function of the typed flight table.

Every report drops only the rows whose needed fields are NULL, so a flight with
a missing arrival delay still counts toward airport popularity, and so on.
Means are plain arithmetic means over flights (never means of means) and
rankings use unrounded means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.aggregate import count_by_key, groups_where, mean_by_key, mean_with_min_count
from tarmac.operators.rank import first_n_by_key, highest_n, lowest_n, lowest_n_per_group
from tarmac.session import run_folder
from tarmac.sources.store import materialize


def airport_endpoints(flights: DataFrame) -> DataFrame:
    """Two rows per flight with both airports known: its origin and its dest (bag union)."""
    both = F.col("origin").isNotNull() & F.col("dest").isNotNull()
    # explode of NULL yields no row, so no filter is needed (see groups_where).
    return flights.select(F.explode(F.when(both, F.array("origin", "dest"))).alias("airport"))


def airport_flight_counts(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals of every airport (q11's full table)."""
    return count_by_key(airport_endpoints(flights), "airport", "flights")


def top_airports(flights: DataFrame, n: int = 10) -> DataFrame:
    """q11: the n busiest airports; ties keep the greater code; rank 1 is busiest."""
    return highest_n(airport_flight_counts(flights), "airport", "flights", n).select(
        "airport", "flights", "rank")


def carrier_performance(flights: DataFrame) -> DataFrame:
    """Mean arrival delay and measured flights of every carrier (q12's full table)."""
    return mean_by_key(flights, "carrier", "arr_delay", measured="measured").select(
        "carrier", "measured", "mean_delay")


def best_carriers(flights: DataFrame, n: int = 10) -> DataFrame:
    """q12: carriers with the lowest mean arrival delay; ties to the smaller code."""
    means = mean_by_key(flights, "carrier", "arr_delay")
    return lowest_n(means, "carrier", "mean_delay", n).select("carrier", "mean_delay", "rank")


def weekday_delay(flights: DataFrame, n: int = 10) -> DataFrame:
    """q13: mean arrival delay per day of the week as written, in weekday order."""
    means = mean_by_key(flights, "day_of_week", "arr_delay")
    return first_n_by_key(means, "day_of_week", n).select("day_of_week", "mean_delay")


def best_carriers_by_origin(flights: DataFrame, n: int = 10) -> DataFrame:
    """q21: per origin, the n carriers with the lowest mean departure delay."""
    means = mean_by_key(flights, ["origin", "carrier"], "dep_delay")
    return lowest_n_per_group(means, "origin", "carrier", "mean_delay", n).select(
        "origin", "rank", "carrier", "mean_delay")


def best_destinations_by_origin(flights: DataFrame, n: int = 10) -> DataFrame:
    """q22: per origin, the n destinations with the lowest mean departure delay."""
    means = mean_by_key(flights, ["origin", "dest"], "dep_delay")
    return lowest_n_per_group(means, "origin", "dest", "mean_delay", n).select(
        "origin", "rank", "dest", "mean_delay")


def best_carriers_by_route(flights: DataFrame, n: int = 10) -> DataFrame:
    """q23: per directed route, the n carriers with the lowest mean arrival delay."""
    means = mean_by_key(flights, ["origin", "dest", "carrier"], "arr_delay")
    return lowest_n_per_group(means, ["origin", "dest"], "carrier", "mean_delay", n).select(
        "origin", "dest", "rank", "carrier", "mean_delay")


def route_delay(flights: DataFrame) -> DataFrame:
    """q24: mean arrival delay of every directed route, no limit."""
    return mean_by_key(flights, ["origin", "dest"], "arr_delay").select(
        "origin", "dest", "mean_delay")


def route_delay_min_count(flights: DataFrame, m: int = 100) -> DataFrame:
    """Route means over routes with at least ``m`` measured flights."""
    return mean_with_min_count(flights, ["origin", "dest"], "arr_delay", m).select(
        "origin", "dest", "measured", "mean_delay")


def busiest_routes(flights: DataFrame, n: int = 10) -> DataFrame:
    """The n directed routes with the most flights; ties keep the greater pair."""
    counts = count_by_key(flights, ["origin", "dest"], "flights")
    return highest_n(counts, ["origin", "dest"], "flights", n).select(
        "origin", "dest", "flights", "rank")


def worst_routes(flights: DataFrame, m: int = 100, n: int = 10) -> DataFrame:
    """The n trusted routes (at least ``m`` measured) with the highest mean arrival delay."""
    return highest_n(route_delay_min_count(flights, m), ["origin", "dest"], "mean_delay", n).select(
        "origin", "dest", "measured", "mean_delay", "rank")


def best_carriers_by_origin_min_count(flights: DataFrame, m: int = 100, n: int = 10) -> DataFrame:
    """q21 restricted to (origin, carrier) pairs with at least ``m`` measured departures."""
    means = mean_with_min_count(flights, ["origin", "carrier"], "dep_delay", m)
    return lowest_n_per_group(means, "origin", "carrier", "mean_delay", n).select(
        "origin", "rank", "carrier", "measured", "mean_delay")


def monthly_carrier_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier and the record's own (year, month)."""
    return mean_by_key(flights, ["carrier", "year", "month"], "arr_delay", measured="measured").select(
        "carrier", "year", "month", "measured", "mean_delay")


def hourly_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per hour of the departure clock (2400 is hour 24)."""
    hour = F.when(F.col("dep_time").between(0, 2400), (F.col("dep_time") / 100).cast("int"))
    timed = flights.withColumn("hour", hour)
    return mean_by_key(timed, "hour", "dep_delay", measured="measured").select(
        "hour", "measured", "mean_delay")


def carrier_weekday_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier and day of the week as written."""
    return mean_by_key(flights, ["carrier", "day_of_week"], "arr_delay", measured="measured").select(
        "carrier", "day_of_week", "measured", "mean_delay")


def daily_airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals of every airport on every day."""
    known = F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("flight_date").isNotNull()
    ends = flights.select(
        "flight_date",
        F.explode(F.when(known, F.array(
            F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        ))).alias("e"))
    return (ends.groupBy(F.col("e.airport").alias("airport"), "flight_date")
            .agg(F.sum("e.dep").cast("long").alias("departures"),
                 F.sum("e.arr").cast("long").alias("arrivals"))
            .select("airport", "flight_date", "departures", "arrivals"))


def origin_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay at every origin airport."""
    return mean_by_key(flights, "origin", "dep_delay", measured="measured").select(
        "origin", "measured", "mean_delay")


# grouping_id values of the sets below; a bit is set for each column left out of a set.
_BY_ROUTE_CARRIER, _BY_ROUTE, _BY_ORIGIN_CARRIER = 0, 1, 2


def delay_means(flights: DataFrame) -> DataFrame:
    """Departure and arrival sums in one pass for (origin, carrier), (origin, dest) and
    (origin, dest, carrier), with ``gid`` telling the sets apart.

    One scan, one parse and one shuffle serve the four keyed rankings (q21 to q24);
    separate group-bys would read and parse the flights once each. The result is
    bounded by routes times carriers.
    """
    sets = [["origin", "dest", "carrier"], ["origin", "dest"], ["origin", "carrier"]]
    return (flights.groupingSets(sets, "origin", "dest", "carrier")
            .agg(F.grouping_id().alias("gid"),
                 F.count("dep_delay").alias("dep_n"), F.avg("dep_delay").alias("dep_mean"),
                 F.count("arr_delay").alias("arr_n"), F.avg("arr_delay").alias("arr_mean")))


def _means_of(means: DataFrame, gid: int, keys: list[str], kind: str) -> DataFrame:
    keep = (F.col("gid") == gid) & (F.col(f"{kind}_n") > 0)
    return groups_where(means, keys, keep).select(*keys, F.col(f"{kind}_mean").alias("mean_delay"))


def rankings_from_means(means: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """q21, q22 and q23 rankings and q24 route means from :func:`delay_means`."""
    return {
        "q21": lowest_n_per_group(_means_of(means, _BY_ORIGIN_CARRIER, ["origin", "carrier"], "dep"),
                                  "origin", "carrier", "mean_delay", n).select(
            "origin", "rank", "carrier", "mean_delay"),
        "q22": lowest_n_per_group(_means_of(means, _BY_ROUTE, ["origin", "dest"], "dep"),
                                  "origin", "dest", "mean_delay", n).select(
            "origin", "rank", "dest", "mean_delay"),
        "q23": lowest_n_per_group(_means_of(means, _BY_ROUTE_CARRIER, ["origin", "dest", "carrier"], "arr"),
                                  ["origin", "dest"], "carrier", "mean_delay", n).select(
            "origin", "dest", "rank", "carrier", "mean_delay"),
        "q24": _means_of(means, _BY_ROUTE, ["origin", "dest"], "arr"),
    }


def carrier_cancellation_rate(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, flights without an arrival delay (cancelled or diverted)
    and their share."""
    agg = flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("arr_delay").isNull(), 1)).alias("missing_arrival"))
    return groups_where(agg, ["carrier"]).select(
        "carrier", "flights", "missing_arrival",
        (F.col("missing_arrival") / F.col("flights")).alias("missing_share"))


def carrier_route_monthly_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier, directed route and the record's (year, month),
    to follow a carrier's punctuality on one route over time."""
    keys = ["carrier", "origin", "dest", "year", "month"]
    return mean_by_key(flights, keys, "arr_delay", measured="measured").select(
        *keys, "measured", "mean_delay")


def airport_delay_vs_recent(flights: DataFrame, days: int = 28) -> DataFrame:
    """Each airport's mean departure delay of a day beside that of the ``days`` calendar days before.

    Flights are first summed per airport and day, so the window sorts one row per day and
    still weighs each flight equally. Days without measured flights have no row.
    """
    keys = ["airport", "flight_date"]
    daily = (flights.groupBy(F.col("origin").alias("airport"), "flight_date")
             .agg(F.count("dep_delay").alias("measured"), F.sum("dep_delay").alias("total")))
    daily = groups_where(daily, keys, F.col("measured") > 0).withColumn("day", F.unix_date("flight_date"))
    before = Window.partitionBy("airport").orderBy("day").rangeBetween(-days, -1)
    recent = F.coalesce(F.sum("measured").over(before), F.lit(0)).alias("recent_measured")
    return (daily.select(*keys, "measured", "total", recent, F.sum("total").over(before).alias("recent_total"))
            .select(*keys, "measured", (F.col("total") / F.col("measured")).alias("mean_delay"), "recent_measured",
                    F.try_divide("recent_total", "recent_measured").alias("recent_mean_delay")))


def carrier_service_periods(flights: DataFrame, gap: int = 30) -> DataFrame:
    """The periods in which each carrier served each directed route.

    A flight date more than ``gap`` days after the one before it starts a new period.
    """
    service = ["carrier", "origin", "dest"]
    dates = groups_where(flights.groupBy(*service, "flight_date").agg(F.count(F.lit(1)).alias("flights")),
                         [*service, "flight_date"])
    in_order = Window.partitionBy(*service).orderBy("flight_date")
    pause = F.datediff("flight_date", F.lag("flight_date").over(in_order))
    starts = dates.withColumn("start", F.when(pause <= gap, 0).otherwise(1))
    return (starts.withColumn("period", F.sum("start").over(in_order))
            .groupBy(*service, "period")
            .agg(F.min("flight_date").alias("first_date"), F.max("flight_date").alias("last_date"),
                 F.count(F.lit(1)).alias("flight_days"), F.sum("flights").alias("flights"))
            .drop("period"))


def monthly_delay_revisions(flights: DataFrame) -> DataFrame:
    """How each carrier's monthly mean arrival delay changed with each file that was loaded.

    Files count as loaded in the order of their names. Flights are first summed per file, so
    the window sorts one row per carrier, month and file and still weighs each flight equally.
    """
    month = ["carrier", "year", "month"]
    by_file = flights.groupBy(*month, "file_name").agg(
        F.count("arr_delay").alias("added"), F.sum("arr_delay").alias("total"))
    by_file = groups_where(by_file, month, F.col("added") > 0)
    in_order = Window.partitionBy(*month).orderBy("file_name")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revised = by_file.withColumn("measured", F.sum("added").over(so_far)).withColumn(
        "mean_delay", F.sum("total").over(so_far) / F.col("measured"))
    return revised.select(*month, "file_name", "added", "measured", "mean_delay",
                          F.lag("mean_delay").over(in_order).alias("previous_mean_delay"))


def best_carrier_backtest(flights: DataFrame) -> DataFrame:
    """Per directed route and month: the carrier that was best in all months before, and how it did.

    Flights are first summed per route, carrier and month. The sums are written to the shared
    folder, so the lines are parsed once although the sums are read three times. Each route's
    months then meet its carriers, so a carrier's past counts also in months in which it doesn't fly.
    """
    route, at = ["origin", "dest"], ["origin", "dest", "year", "month"]
    cells = flights.groupBy(*route, "carrier", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")
                            ).agg(F.count("arr_delay").alias("n"), F.sum("arr_delay").alias("total"))
    cells = materialize(groups_where(cells, [*at, "carrier"], F.col("n") > 0),
                        run_folder(flights.sparkSession, "carrier-months"))
    months = cells.groupBy(*at).agg(F.sum("n").alias("route_measured"), F.sum("total").alias("route_total"))
    grid = months.join(cells.select(*route, "carrier").distinct(), route).join(cells, [*at, "carrier"], "left")
    before = Window.partitionBy(*route, "carrier").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    past = grid.withColumn("past", F.try_divide(F.sum("total").over(before), F.sum("n").over(before)))
    return lowest_n_per_group(past.filter("past IS NOT NULL"), at, "carrier", "past", 1).select(
        *at, "carrier", F.coalesce("n", F.lit(0)).alias("carrier_measured"),
        (F.col("total") / F.col("n")).alias("carrier_mean_delay"), "route_measured",
        (F.col("route_total") / F.col("route_measured")).alias("route_mean_delay"))
