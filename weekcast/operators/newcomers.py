"""Forecasts of products too new for a model, from how comparable ones went on after their first weeks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: From the closest to the widest circle of peers, with the columns in which they are alike.
LEVELS = {"class": ["category", "class"], "category": ["category"], "all": []}


def product_group(info: DataFrame) -> DataFrame:
    """Category and class of each vpn, from its row with the lowest brand code: vpn, category, class."""
    order = F.struct(F.col("brand_code").isNull(), "brand_code", F.col("brand_name").isNull(), "brand_name")
    return info.groupBy("vpn").agg(F.min_by(F.struct("category", "class"), order).alias("g")).select("vpn", "g.category", "g.class")


def _courses(peers: DataFrame, horizon: int) -> DataFrame:
    """For each number of first weeks of each peer: its mean in them and in the weeks after, over its mean in all."""
    ys, n = F.col("ys"), F.size("ys")
    mean = F.aggregate(ys, F.lit(0.0), lambda total, y: total + y) / n

    def mean_of(part):
        return F.aggregate(part, F.lit(0.0), lambda total, y: total + y) / F.size(part)
    weeks = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.struct(
        i.alias("n_weeks"), (mean_of(F.slice(ys, F.lit(1), i)) / mean).alias("early"), (mean_of(F.slice(ys, i + 1, F.lit(horizon))) / mean).alias("later")))
    return peers.where((n > 1) & (mean > 0)).select("category", "class", F.inline(weeks))


def forecast_newcomers(new: DataFrame, peers: DataFrame, groups: DataFrame, horizon: int) -> DataFrame:
    """Quantity of the horizon for each vpn of ``new``; both it and ``peers`` hold vpn and its dense series ``ys``.

    Peers are the products of the same category and class, else of the same
    category, else all. The vpn's mean week is carried on as theirs were after
    as many weeks; where no peer has sold for longer, it stays.
    Columns: vpn, n_weeks, weekly_qty, peer_level, n_peers, predicted_qty.

    Peers are summed up by group and number of weeks before they meet the new
    products, so no pair of products is ever formed.
    """
    peers = peers.join(groups, "vpn", "left")
    courses = _courses(peers, horizon)
    total = F.aggregate("ys", F.lit(0.0), lambda total, y: total + y)
    rows = new.join(groups, "vpn", "left").select("vpn", "category", "class", F.size("ys").cast("long").alias("n_weeks"), (total / F.size("ys")).alias("weekly_qty"))
    for level, keys in LEVELS.items():
        sizes = peers.groupBy(*keys).agg(F.count("*").alias(f"{level}_peers"))
        course = courses.groupBy(*keys, "n_weeks").agg((F.sum("later") / F.sum("early")).alias(f"{level}_course"))
        rows = (rows.join(sizes, keys, "left") if keys else rows.join(F.broadcast(sizes)))  # without keys one row
        rows = rows.join(course, [*keys, "n_weeks"], "left")
    found = reduce(lambda rest, level: F.when(F.col(f"{level}_peers") > 0, F.struct(
        F.lit(level).alias("level"), F.col(f"{level}_peers").alias("peers"), F.col(f"{level}_course").alias("course"))).otherwise(rest),
        reversed(LEVELS), F.struct(F.lit("all").alias("level"), F.lit(0).cast("long").alias("peers"), F.lit(None).cast("double").alias("course")))
    rows = rows.withColumn("found", found)
    return rows.select("vpn", "n_weeks", "weekly_qty", F.col("found.level").alias("peer_level"), F.col("found.peers").alias("n_peers"),
                       (horizon * F.col("weekly_qty") * F.coalesce("found.course", F.lit(1.0))).alias("predicted_qty"))
