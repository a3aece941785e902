"""The used-car market over time: price histories, comparable cars, a price index and time on the market.

One listing may hold a large part of all rows, so rows are first reduced to one for each listing and
time, which Spark does before the shuffle, and ordered only within a day or a month.  What one day needs
from the others is carried over in a table with one row per listing and day.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.functions import text as tx

#: Ids that stand for a missing one, in lower case.
MISSING_IDS = ("", "-", "nan", "none")
YEARS_APART = 1
KM_APART = 20_000
GONE_AFTER_DAYS = 30


def listing_id(external_id: Column | str) -> Column:
    """The trimmed id without a trailing ``.0``; NULL when it is missing."""
    trimmed = tx.utrim(external_id)
    return F.when(~F.lower(trimmed).isin(*MISSING_IDS), F.regexp_replace(trimmed, r"\.0$", ""))


def price_sightings(raw: DataFrame) -> DataFrame:
    """``(external_id, scraped_at, price)``: raw rows with an id and a price above 0."""
    return raw.select(listing_id("external_id").alias("external_id"), "scraped_at", tx.parse_price("price").alias("price")) \
        .where("external_id IS NOT NULL AND price > 0")


def price_history(raw: DataFrame) -> DataFrame:
    """One row per listing and period of an unchanged asking price, with the change from the price before."""
    seen = price_sightings(raw).groupBy("external_id", "scraped_at").agg(F.min("price").alias("price"))
    seen = seen.withColumn("day", F.to_date("scraped_at"))
    in_day, by_day = Window.partitionBy("external_id", "day").orderBy("scraped_at"), Window.partitionBy("external_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)

    days = seen.groupBy("external_id", "day").agg(F.max_by("price", "scraped_at").alias("last"), F.count("*").alias("n"))
    days = days.select("external_id", "day", F.lag("last").over(by_day).alias("price_before"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("seen_before"),
                       F.sum("n").over(Window.partitionBy("external_id")).alias("seen_in_all"))
    rows = seen.withColumns({"place": F.row_number().over(in_day), "before": F.lag("price").over(in_day)}) \
        .join(days, ["external_id", "day"]).withColumn("before", F.coalesce("before", "price_before"))
    # A period begins where the price differs from the one seen before.
    begins = rows.where("before IS NULL OR before <> price").select(
        "external_id", "day", "scraped_at", "price", "before", "seen_in_all",
        (F.col("seen_before") + F.col("place")).alias("place"))

    start = F.struct("scraped_at", "place")
    days = begins.groupBy("external_id", "day").agg(F.min(start).alias("first"), F.count("*").alias("n"))
    days = days.select("external_id", "day", F.lead("first").over(by_day).alias("next_day"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("periods_before"))
    rows = begins.withColumns({"next": F.lead(start).over(in_day), "period": F.row_number().over(in_day)}) \
        .join(days, ["external_id", "day"]).withColumn("next", F.coalesce("next", "next_day"))
    return rows.select(
        "external_id", (F.col("periods_before") + F.col("period")).cast("int").alias("period"), "price",
        F.col("scraped_at").alias("valid_from"), F.col("next.scraped_at").alias("valid_to"),
        (F.coalesce("next.place", F.col("seen_in_all") + 1) - F.col("place")).alias("observations"),
        (100 * (F.col("price") - F.col("before")) / F.col("before")).alias("change_pct"))


def window_medians(mileage: list[int], price: list[float], own: list[int]) -> Iterator[tuple[int, float | None]]:
    """For each place in ``own``: the number of other cars within ``KM_APART``, and the median of their prices.

    The cars are in order of mileage.  A window moves along with them and keeps its prices sorted.
    """
    window: list[float] = []
    low = high = 0
    for at in own:
        while high < len(mileage) and mileage[high] <= mileage[at] + KM_APART:
            insort(window, price[high])
            high += 1
        while mileage[low] < mileage[at] - KM_APART:
            del window[bisect_left(window, price[low])]
            low += 1
        others, mine = len(window) - 1, bisect_right(window, price[at]) - 1
        middle = [window[k + (k >= mine)] for k in {(others - 1) // 2, others // 2}] if others else []
        yield others, sum(middle) / len(middle) if middle else None


def comparable_prices(cars: DataFrame) -> DataFrame:
    """Every car's price beside the median of similar ones: same brand and model, similar year and mileage.

    ``cars`` are modelling rows.  They are dealt by brand, model, year and ``KM_APART`` of mileage; each is also
    sent to the neighbours of its cell, so a frequent model is the work of many tasks.  Without a model or
    similar cars the number is 0 and the median NULL.
    """
    rows = cars.select("id", "price", "brand", "model", "year", "mileage")
    cell = F.floor(F.col("mileage") / KM_APART)
    years = F.explode(F.sequence(F.col("year") - YEARS_APART, F.col("year") + YEARS_APART)).alias("to_year")
    dealt = rows.where("model IS NOT NULL").select("*", cell.alias("cell"), years)
    dealt = dealt.select("*", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)).alias("to_cell"))
    dealt = dealt.withColumn("own", (F.col("year") == F.col("to_year")) & (F.col("cell") == F.col("to_cell")))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("mileage", ignore_index=True)
        own = group.index[group["own"]].tolist()
        found = pd.DataFrame(window_medians(group["mileage"].tolist(), group["price"].tolist(), own),
                             columns=["comparables", "median_price"])
        return pd.concat([group.loc[own, ["id", "price"]].reset_index(drop=True), found], axis=1)
    found = dealt.select("id", "price", "brand", "model", "mileage", "to_year", "to_cell", "own") \
        .groupBy("brand", "model", "to_year", "to_cell") \
        .applyInPandas(run, "id string, price double, comparables bigint, median_price double")
    alone = rows.where("model IS NULL").select("id", "price", F.lit(0).cast("bigint").alias("comparables"),
                                               F.lit(None).cast("double").alias("median_price"))
    return found.withColumn("median_price", F.nanvl("median_price", F.lit(None))).unionByName(alone) \
        .withColumn("pct_of_median", 100 * F.col("price") / F.col("median_price"))


def market_price_index(raw: DataFrame) -> DataFrame:
    """Per month the mean price change of listings also seen in the month before, chained to an index from 100."""
    month = F.trunc("scraped_at", "month").alias("month")
    # The last price of a month, and of several at that time the lowest.
    last = price_sightings(raw).groupBy("external_id", month).agg(
        F.max(F.struct("scraped_at", (-F.col("price")).alias("minus"))).alias("s"))
    own = Window.partitionBy("external_id").orderBy("month")
    price = last.select("month", (-F.col("s.minus")).alias("price"), F.lag("month").over(own).alias("month_before"),
                        (-F.lag("s.minus").over(own)).alias("before"))
    ratio = F.when(F.col("month_before") == F.add_months("month", -1), F.ln(F.col("price") / F.col("before")))
    months = price.groupBy("month").agg(F.count("*").alias("listings"), F.count(ratio).alias("matched"), F.avg(ratio).alias("growth"))
    every = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    so_far = F.sum(F.coalesce("growth", F.lit(0.0))).over(Window.orderBy("month"))  # one row per month
    return every.join(months, "month", "left").select(
        "month", F.coalesce("listings", F.lit(0)).alias("listings"), F.coalesce("matched", F.lit(0)).alias("matched"),
        (100 * (F.exp("growth") - 1)).alias("change_pct"), (100 * F.exp(so_far)).alias("price_index"))


def time_on_market(raw: DataFrame) -> DataFrame:
    """Per brand the share of listings still online after a number of days (Kaplan-Meier estimate)."""
    rows = raw.select(listing_id("external_id").alias("external_id"), "scraped_at", tx.clean_text("brand").alias("brand")) \
        .where("external_id IS NOT NULL")
    listings = rows.groupBy("external_id").agg(F.min("brand").alias("brand"), F.min("scraped_at").alias("first"),
                                               F.max("scraped_at").alias("last"))
    newest = listings.agg(F.max("last").alias("newest"))
    days = F.floor((F.unix_micros("last") - F.unix_micros("first")) / 86_400_000_000)
    gone = F.col("last") < F.col("newest") - F.expr(f"interval {GONE_AFTER_DAYS * 24} hours")
    counts = listings.join(F.broadcast(newest), F.col("last") <= F.col("newest")).groupBy("brand", days.cast("int").alias("days")).agg(
        F.count("*").alias("n"), F.count_if(gone).alias("gone"))
    brand = Window.partitionBy("brand").orderBy("days")
    longer = F.sum("n").over(brand.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return counts.withColumn("at_risk", longer).withColumn(
        "share_online", F.product(1 - F.col("gone") / F.col("at_risk")).over(brand)) \
        .where("gone > 0").select("brand", "days", "at_risk", "gone", "share_online")
