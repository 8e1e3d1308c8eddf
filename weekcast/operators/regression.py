"""Weekly demand explained by price, month and sale period, one regression per vpn.

All series are fitted at once from sums: one grouped pass over the regressor
rows gives each vpn's sums by month, and the coefficients are expressions of
them. Effects are shrunk towards none, the more the fewer weeks speak for them,
so a series of one week forecasts its mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.calendar import sales_period
from weekcast.functions.dates import lit_date
from weekcast.operators.series import dense_length

#: Each effect is fitted as if so many further weeks had shown none. Prices move by small fractions,
#: so their squares add up to little: a week at twice the mean price counts 1.
SALE_PRIOR, PRICE_PRIOR, MONTH_PRIOR = 1.0, 0.1, 4.0


def regressor_rows(profile: DataFrame, prices: DataFrame, end: dt.date, weeks_ahead: int) -> DataFrame:
    """The weeks of each vpn's series up to ``end``, and the Mondays after it, with their regressors.

    ``profile``: one row per vpn as ``series_profile`` gives it. ``prices``:
    vpn, week, price. Columns: vpn, week, month, sales_period, price, qty. The
    price of a past week is that week's own (NULL without one); the coming weeks
    have the vpn's latest, and a NULL qty.
    """
    by_vpn = prices.groupBy("vpn").agg(F.map_from_entries(F.collect_list(F.struct("week", "price"))).alias("prices"),
                                       F.max_by("price", "week").alias("latest"))
    n, next_monday = dense_length(end), end + dt.timedelta(days=7 - end.weekday())
    past = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.date_add("first_week", i * 7))
    past = F.transform(past, lambda week: F.struct(
        week.alias("week"), F.element_at("prices", week).alias("price"), F.coalesce(F.element_at("weeks", week), F.lit(0.0)).alias("qty")))
    ahead = F.array(*(F.struct(lit_date(next_monday + dt.timedelta(days=7 * i)).alias("week"), F.col("latest").alias("price"),
                               F.lit(None).cast("double").alias("qty")) for i in range(weeks_ahead)))
    rows = profile.join(by_vpn, "vpn", "left").select("vpn", F.inline(F.when(n > 0, F.concat(past, ahead)).otherwise(ahead)))
    return rows.select("vpn", "week", F.month("week").alias("month"), sales_period("week").alias("sales_period"), "price", "qty")


def fit_regressions(rows: DataFrame) -> DataFrame:
    """One row of coefficients per vpn, from its rows with a quantity.

    Columns: vpn, mean (weekly qty), sale_share (of the weeks), mean_price,
    sale_effect, price_effect (of a price twice the mean), month_effects (map).
    """
    priced = F.col("price").isNotNull()
    sale, qty, price = F.col("sales_period"), F.col("qty"), F.col("price")
    by_month = rows.filter("qty IS NOT NULL").groupBy("vpn", "month", "sales_period").agg(
        F.count("*").alias("n"), F.sum(qty).alias("qty"), F.count(price).alias("n_priced"), F.sum(price).alias("price"),
        F.sum(price * price).alias("price2"), F.sum(price * qty).alias("price_qty"), F.sum(F.when(priced, qty)).alias("priced_qty"))
    sums = by_month.groupBy("vpn").agg(
        F.sum("n").alias("n"), F.sum("qty").alias("qty"), F.sum(sale * F.col("n")).alias("sale"), F.sum(sale * qty).alias("sale_qty"),
        F.sum("n_priced").alias("n_priced"), F.sum("price").alias("price"), F.sum("price2").alias("price2"), F.sum("price_qty").alias("price_qty"),
        F.sum("priced_qty").alias("priced_qty"), F.sum(sale * price).alias("price_sale"), F.sum(sale * F.col("n_priced")).alias("priced_sale"),
        F.collect_list(F.struct("month", "sales_period", "n", "qty", "n_priced", "price")).alias("months"))
    means = sums.withColumns({"mean": F.col("qty") / F.col("n"), "sale_share": F.col("sale") / F.col("n"),
                              "mean_price": F.nullif(F.try_divide("price", "n_priced"), F.lit(0.0))})

    def by_price(total: str, per_priced: Column) -> Column:
        """A sum over priced weeks times their price's distance from the mean price, as a fraction of it."""
        return F.coalesce(F.col(total) / F.col("mean_price") - per_priced, F.lit(0.0))
    price_price = F.greatest(F.coalesce(F.col("price2") / F.col("mean_price") ** 2 - F.col("n_priced"), F.lit(0.0)), F.lit(0.0))
    moments = means.withColumns({
        "ss": F.col("sale") * (1 - F.col("sale_share")) + SALE_PRIOR, "pp": price_price + PRICE_PRIOR,
        "sp": by_price("price_sale", F.col("priced_sale")), "sy": F.col("sale_qty") - F.col("sale") * F.col("mean"),
        "py": by_price("price_qty", F.col("priced_qty"))})
    determinant = F.col("ss") * F.col("pp") - F.col("sp") ** 2
    effects = moments.withColumns({"sale_effect": (F.col("sy") * F.col("pp") - F.col("py") * F.col("sp")) / determinant,
                                   "price_effect": (F.col("py") * F.col("ss") - F.col("sy") * F.col("sp")) / determinant})

    def month_effect(m: Column) -> Column:
        """What the month's weeks sold beyond the other effects."""
        dearer = F.coalesce(m["price"] / F.col("mean_price") - m["n_priced"], F.lit(0.0))
        explained = m["n"] * (F.col("mean") + F.col("sale_effect") * (m["sales_period"] - F.col("sale_share"))) + F.col("price_effect") * dearer
        return F.struct(m["month"], (m["qty"] - explained) / (m["n"] + MONTH_PRIOR))
    return effects.select("vpn", "mean", "sale_share", "mean_price", "sale_effect", "price_effect",
                          F.map_from_entries(F.transform("months", month_effect)).alias("month_effects"))


def forecast_rows(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """``rows`` with each week's ``predicted_qty``, never negative; a week without a price counts as one at the mean price."""
    dearer = F.coalesce(F.col("price") / F.col("mean_price") - 1, F.lit(0.0))
    expected = (F.col("mean") + F.col("sale_effect") * (F.col("sales_period") - F.col("sale_share")) + F.col("price_effect") * dearer
                + F.coalesce(F.element_at("month_effects", F.col("month")), F.lit(0.0)))
    return rows.join(fitted, "vpn").select(*rows.columns, F.greatest(expected, F.lit(0.0)).alias("predicted_qty"))
