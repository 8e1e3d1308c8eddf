"""Forecasters as native Spark expressions over a dense weekly array ``ys``.

Each model is a left fold (``aggregate``) over the series in week order, so
every series is fitted inside one projection: no Python worker, no per-series
job, one shuffle on vpn to build the arrays. Models:

* Croston (1972) with smoothing constant alpha.
* Teunter-Syntetos-Babai (2011): demand size and demand probability.
* Simple exponential smoothing, Holt linear trend and damped trend.
* Automatic exponential smoothing: a parameter grid of the three families
  scored by AICc, the best kept (ties go to the earlier family/parameters).
* ADIDA (Nikolopoulos et al. 2011) and IMAPA (Petropoulos & Kourentzes 2015).
* AR(1) with intercept by least squares.

Every ``*_forecast`` returns the total over ``h`` weeks.

Expression size matters: referring twice to a fold's result in a Column
expression copies the whole fold into the plan. Final values are therefore
derived inside ``aggregate``'s finish function or through ``_let`` (a
one-element ``transform``), so each fold appears once in the plan and runs
once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def D0() -> Column:
    return F.lit(0.0)


def DNULL() -> Column:
    return F.lit(None).cast("double")


def INF() -> Column:
    return F.lit(float("inf"))


# Automatic exponential smoothing grids (alpha; alpha x beta; alpha x beta x phi).
SES_ALPHAS = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
TREND_ALPHAS = (0.1, 0.3, 0.5)
TREND_BETAS = (0.05, 0.1, 0.2)
DAMPED_PHIS = (0.8, 0.9, 0.98)
# Parameter counts used in AICc: SES, Holt, damped trend.
ETS_K = {"ses": 3, "holt": 5, "damped": 6}

# ADIDA chooses its smoothing constant on the aggregated series from these values.
ADIDA_ALPHAS = (0.1, 0.2, 0.3)


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column function) as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


# ---------------------------------------------------------------- Croston

def croston_state(ys: Column, alpha=0.1) -> Column:
    """Final struct(q, p): smoothed demand size and smoothed interval; NULLs when no demand."""
    a = _lit(alpha)
    init = F.struct(DNULL().alias("q"), DNULL().alias("p"), F.lit(1.0).alias("gap"))

    def step(s, y):
        demand = F.struct(
            F.when(s["q"].isNull(), y).otherwise(a * y + (1 - a) * s["q"]).alias("q"),
            F.when(s["p"].isNull(), s["gap"]).otherwise(a * s["gap"] + (1 - a) * s["p"]).alias("p"),
            F.lit(1.0).alias("gap"))
        quiet = F.struct(s["q"].alias("q"), s["p"].alias("p"), (s["gap"] + 1).alias("gap"))
        return F.when(y > 0, demand).otherwise(quiet)

    return F.aggregate(ys, init, step, lambda s: F.struct(s["q"].alias("q"), s["p"].alias("p")))


def croston_from_state(q: Column, p: Column, h) -> Column:
    """h * q / p, 0 when the series had no demand."""
    return F.when(q.isNull(), D0()).otherwise(_lit(h) * q / p)


def croston_forecast(ys: Column, h=12, alpha=0.1) -> Column:
    return _let(croston_state(ys, alpha), lambda s: croston_from_state(s["q"], s["p"], h))


# ---------------------------------------------------------------- TSB

def tsb_state(ys: Column, alpha_d=0.2, alpha_p=0.2) -> Column:
    """Final struct(z, p): demand size updated on demand weeks, probability every week."""
    ad, ap = _lit(alpha_d), _lit(alpha_p)
    init = F.struct(DNULL().alias("z"), DNULL().alias("p"))

    def step(s, y):
        hit = F.when(y > 0, F.lit(1.0)).otherwise(D0())
        z = (F.when(y > 0, F.when(s["z"].isNull(), y).otherwise(ad * y + (1 - ad) * s["z"]))
             .otherwise(s["z"]))
        p = F.when(s["p"].isNull(), hit).otherwise(ap * hit + (1 - ap) * s["p"])
        return F.struct(z.alias("z"), p.alias("p"))

    return F.aggregate(ys, init, step)


def tsb_forecast(ys: Column, h=12, alpha_d=0.2, alpha_p=0.2) -> Column:
    return _let(tsb_state(ys, alpha_d, alpha_p),
                lambda s: F.when(s["z"].isNull(), D0()).otherwise(_lit(h) * s["z"] * s["p"]))


# ---------------------------------------------------------------- exponential smoothing

def ses_state(ys: Column, alpha) -> Column:
    """Final struct(l, b, sse) of simple exponential smoothing started at the first value (b = 0)."""
    a = _lit(alpha)
    init = F.struct(DNULL().alias("l"), D0().alias("b"), D0().alias("sse"))

    def step(s, y):
        e = y - s["l"]
        return F.when(s["l"].isNull(), F.struct(y.alias("l"), D0().alias("b"), D0().alias("sse"))).otherwise(
            F.struct((s["l"] + a * e).alias("l"), D0().alias("b"), (s["sse"] + e * e).alias("sse")))

    return F.aggregate(ys, init, step)


def trend_state(ys: Column, alpha, beta, phi=1.0) -> Column:
    """Final struct(l, b, sse) of (damped) trend smoothing: l = y1, b = y2 - y1, then weeks 3..n.

    NULL when the series has fewer than two weeks. phi = 1 is Holt's linear trend.
    """
    a, b_, ph = _lit(alpha), _lit(beta), _lit(phi)
    first, second = F.try_element_at(ys, F.lit(1)), F.try_element_at(ys, F.lit(2))
    init = F.struct(first.alias("l"), (second - first).alias("b"), D0().alias("sse"))

    def step(s, y):
        pb = ph * s["b"]
        e = y - (s["l"] + pb)
        return F.struct((s["l"] + pb + a * e).alias("l"), (pb + a * b_ * e).alias("b"),
                        (s["sse"] + e * e).alias("sse"))

    rest = F.slice(ys, 3, F.greatest(F.size(ys) - 2, F.lit(0)))
    return F.when(F.size(ys) >= 2, F.aggregate(rest, init, step))


def damped_steps(phi: float, h: int) -> float:
    """sum over j = 1..h of sum over i = 1..j of phi^i (equals h(h+1)/2 for phi = 1)."""
    return sum(sum(phi ** i for i in range(1, j + 1)) for j in range(1, h + 1))


def _damped_steps_col(phi: Column, h: int) -> Column:
    """Column form of ``damped_steps``: sum over i = 1..h of (h - i + 1) phi^i."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(h)), D0(),
                       lambda acc, i: acc + (F.lit(h) - i + 1).cast("double") * F.pow(phi, i))


def level_trend_total(state: Column, h: int, phi=1.0) -> Column:
    """Forecast total over h weeks from a struct(l, b): h·l + b·steps(phi, h)."""
    steps = F.lit(damped_steps(phi, h)) if not isinstance(phi, Column) else _damped_steps_col(phi, h)
    return F.lit(float(h)) * state["l"] + state["b"] * steps


def ses_forecast(ys: Column, h=12, alpha=0.1) -> Column:
    return _let(ses_state(ys, alpha), lambda s: F.lit(float(h)) * s["l"])


def holt_forecast(ys: Column, h=12, alpha=0.3, beta=0.1) -> Column:
    return _let(trend_state(ys, alpha, beta, 1.0), lambda s: level_trend_total(s, h, 1.0))


def damped_forecast(ys: Column, h=12, alpha=0.3, beta=0.1, phi=0.9) -> Column:
    return _let(trend_state(ys, alpha, beta, phi), lambda s: level_trend_total(s, h, phi))


def _aicc(n: Column, sse: Column, k) -> Column:
    """AICc of a fit with k parameters; +inf when n - k - 1 <= 0 (too few weeks to score)."""
    kk = _lit(k)
    value = (n * F.log(F.greatest(sse / n, F.lit(1e-12))) + 2 * kk
             + 2 * kk * (kk + 1) / (n - kk - 1))
    return F.coalesce(F.when((n - kk - 1) > 0, value), INF())


def _ets_grid() -> Column:
    rows = ([("ses", a, None, None, ETS_K["ses"]) for a in SES_ALPHAS]
            + [("holt", a, b, 1.0, ETS_K["holt"]) for a in TREND_ALPHAS for b in TREND_BETAS]
            + [("damped", a, b, p, ETS_K["damped"]) for a in TREND_ALPHAS for b in TREND_BETAS for p in DAMPED_PHIS])
    return F.array(*[F.struct(F.lit(m).alias("model"), F.lit(a).alias("alpha"),
                              F.lit(b).cast("double").alias("beta"), F.lit(p).cast("double").alias("phi"),
                              F.lit(float(k)).alias("k")) for m, a, b, p, k in rows])


def ets_auto(ys: Column, h: int = 12) -> Column:
    """Automatic choice among SES, Holt and damped trend over a fixed grid by AICc.

    Returns struct(model, alpha, beta, phi, sse, aicc, predicted_qty, level,
    trend), where level and trend are the chosen fit's final state (trend 0 for
    SES), enough to forecast again without refitting (``ets_from_state``).
    Series too short to score any candidate keep the first, SES with alpha 0.1. The grid is a literal array,
    fitted with ``transform`` inside the row (no join with the grid); the
    best candidate is kept by a fold over the scored candidates.
    """
    n = F.size(ys).cast("double")

    def fit(g):
        st = F.when(g["model"] == "ses", ses_state(ys, g["alpha"])).otherwise(
            trend_state(ys, g["alpha"], g["beta"], g["phi"]))
        return F.struct(g.alias("g"), st.alias("st"))

    def score(c):
        g, st = c["g"], c["st"]
        phi = F.coalesce(g["phi"], F.lit(1.0))
        return F.struct(g["model"].alias("model"), g["alpha"].alias("alpha"), g["beta"].alias("beta"),
                        g["phi"].alias("phi"), st["sse"].alias("sse"),
                        F.when(st.isNull(), INF()).otherwise(_aicc(n, st["sse"], g["k"])).alias("aicc"),
                        (F.lit(float(h)) * st["l"] + st["b"] * _damped_steps_col(phi, h)).alias("predicted_qty"),
                        st["l"].alias("level"), st["b"].alias("trend"))

    scored = F.transform(F.transform(_ets_grid(), fit), score)
    empty = F.struct(F.lit(None).cast("string").alias("model"), DNULL().alias("alpha"), DNULL().alias("beta"),
                     DNULL().alias("phi"), DNULL().alias("sse"), DNULL().alias("aicc"),
                     DNULL().alias("predicted_qty"), DNULL().alias("level"), DNULL().alias("trend"))
    best = F.aggregate(scored, empty,
                       lambda b, c: F.when(b["model"].isNull() | (c["aicc"] < b["aicc"]), c).otherwise(b))
    return best


# The search for better parameters starts this far around the grid's choice, halves its steps when none is better,
# and stays within these bounds.
FIT_STEP, FIT_ROUNDS = 0.1, 14
FIT_BOUNDS = {"alpha": (0.01, 0.99), "beta": (0.0, 0.99), "phi": (0.8, 0.98)}
_FIT = "struct<alpha:double,beta:double,phi:double,step:double,l:double,b:double,sse:double>"


def ets_fitted(ys: Column, h: int = 12) -> Column:
    """The model that ``ets_auto`` chooses, with its parameters fitted between the values of the grid.

    Each round tries a step up and down in every parameter of the model and
    takes the best, so the squared error never exceeds that of the grid.
    Returns struct(model, alpha, beta, phi, sse, grid_sse, predicted_qty).
    """
    def search(chosen):
        ses, damped = chosen["model"] == "ses", chosen["model"] == "damped"

        def fitted(alpha, beta, phi, step):
            state = F.when(ses, ses_state(ys, alpha)).otherwise(trend_state(ys, alpha, beta, phi))
            return _let(state, lambda s: F.struct(alpha.alias("alpha"), beta.alias("beta"), phi.alias("phi"), step.alias("step"),
                                                  s["l"].alias("l"), s["b"].alias("b"), s["sse"].alias("sse")).cast(_FIT))

        def tries(s):
            """The parameters after one step each way; where a model lacks the parameter, nothing changes."""
            def moved(name, sign):
                low, high = FIT_BOUNDS[name]
                return F.least(F.greatest(s[name] + sign * s["step"], F.lit(low)), F.lit(high))
            uses = {"alpha": F.lit(True), "beta": ~ses, "phi": damped}
            return F.array(*(F.struct(*(F.when(uses[name], moved(name, sign)).otherwise(s[name]).alias(name) if name == moving else s[name].alias(name)
                                        for name in FIT_BOUNDS)) for moving in FIT_BOUNDS for sign in (1, -1)))

        def better(s, _):
            found = F.transform(tries(s), lambda t: fitted(t["alpha"], t["beta"], t["phi"], s["step"]))
            best = F.aggregate(found, s, lambda a, c: F.when(c["sse"] < a["sse"], c).otherwise(a))
            rest = F.struct(*(s[name] for name in ("alpha", "beta", "phi")), (s["step"] / 2).alias("step"), s["l"], s["b"], s["sse"]).cast(_FIT)
            return _let(best, lambda b: F.when(b["sse"] < s["sse"], b).otherwise(rest))
        start = F.struct(chosen["alpha"], F.coalesce(chosen["beta"], D0()), F.coalesce(chosen["phi"], F.lit(1.0)), F.lit(FIT_STEP),
                         chosen["level"], chosen["trend"], chosen["sse"]).cast(_FIT)
        end = F.aggregate(F.sequence(F.lit(1), F.lit(FIT_ROUNDS)), start, better)
        return _let(end, lambda s: F.struct(
            chosen["model"].alias("model"), s["alpha"].alias("alpha"), F.when(~ses, s["beta"]).alias("beta"), F.when(~ses, s["phi"]).alias("phi"),
            s["sse"].alias("sse"), chosen["sse"].alias("grid_sse"),
            ets_from_state(s["l"], s["b"], F.when(~ses, s["phi"]), h).alias("predicted_qty")))
    return _let(ets_auto(ys, h), search)


def ets_from_state(level: Column, trend: Column, phi: Column, h: int) -> Column:
    """h-week total from a stored smoothing state: h·level + trend·steps(phi, h).

    phi is NULL for SES (its trend is 0) and 1 for Holt's linear trend. NULL
    without a level (an empty series), as the direct forecast.
    """
    steps = _damped_steps_col(F.coalesce(phi, F.lit(1.0)), h)
    return F.lit(float(h)) * level + F.coalesce(trend, D0()) * steps


# ---------------------------------------------------------------- ADIDA / IMAPA

def _bucket_sums(ys: Column, level: Column) -> Column:
    """Non-overlapping sums of ``level`` weeks, the first (n mod level) weeks dropped."""
    n = F.size(ys)
    skip = n % level
    return F.transform(F.sequence(F.lit(0), (n / level).cast("int") - 1),
                       lambda j: F.aggregate(F.slice(ys, skip + j * level + 1, level), D0(),
                                             lambda acc, y: acc + y))


def _adida_rate(ys: Column, level: Column) -> Column:
    """Per-week rate: SES level of the bucket sums (alpha chosen by lowest SSE) divided by the bucket size."""
    def best_fit(buckets):
        fits = F.transform(F.array(*[F.lit(a) for a in ADIDA_ALPHAS]), lambda a: ses_state(buckets, a))
        empty = F.struct(DNULL().alias("l"), D0().alias("b"), DNULL().alias("sse"))
        return F.aggregate(fits, empty,
                           lambda b, c: F.when(b["sse"].isNull() | (c["sse"] < b["sse"]), c).otherwise(b),
                           lambda b: b["l"] / level)
    return _let(_bucket_sums(ys, level), best_fit)


def aggregation_level(ys: Column) -> Column:
    """Bucket size: mean interval between demand weeks (n / k) rounded half to even, at least 1."""
    n = F.size(ys)
    k = F.size(F.filter(ys, lambda y: y > 0))
    return F.when(k > 0, F.greatest(F.bround(n / k, 0).cast("int"), F.lit(1)))


def adida_forecast(ys: Column, h=12) -> Column:
    return _let(aggregation_level(ys), lambda level: F.when(level.isNull(), D0()).otherwise(
        F.lit(float(h)) * _adida_rate(ys, level)))


def imapa_forecast(ys: Column, h=12) -> Column:
    """Mean of the ADIDA per-week rates over bucket sizes 1..level, times h."""
    def over_levels(level):
        rates = F.transform(F.sequence(F.lit(1), F.coalesce(level, F.lit(1))), lambda lv: _adida_rate(ys, lv))
        mean_rate = F.aggregate(rates, F.struct(D0().alias("s"), D0().alias("c")),
                                lambda acc, r: F.struct((acc["s"] + r).alias("s"), (acc["c"] + 1).alias("c")),
                                lambda acc: acc["s"] / acc["c"])
        return F.when(level.isNull(), D0()).otherwise(F.lit(float(h)) * mean_rate)
    return _let(aggregation_level(ys), over_levels)


# ---------------------------------------------------------------- AR(1)

def ar1_fit(ys: Column) -> Column:
    """Least squares of y_t on y_(t-1), t = 2..n: struct(intercept, slope, mean).

    slope is NULL when the lagged values are constant; mean is the mean of all n values.
    """
    n = F.size(ys)
    # Values are summed as distances from the first, so that a constant lag gives exactly 0.
    first = F.try_element_at(ys, F.lit(1))

    def step(s, t):
        x, y = F.try_element_at(ys, t - 1) - first, F.try_element_at(ys, t) - first
        return F.struct((s["sx"] + x).alias("sx"), (s["sy"] + y).alias("sy"),
                        (s["sxx"] + x * x).alias("sxx"), (s["sxy"] + x * y).alias("sxy"))

    def finish(s):
        m = (n - 1).cast("double")
        den = m * s["sxx"] - s["sx"] * s["sx"]
        slope = F.when((n >= 2) & (den != 0), (m * s["sxy"] - s["sx"] * s["sy"]) / den)
        intercept = F.try_divide(s["sy"] - slope * s["sx"], m) + first * (1 - slope)
        mean = first + F.try_divide(s["sy"], n.cast("double"))
        return F.struct(intercept.alias("intercept"), slope.alias("slope"), mean.alias("mean"))

    zero = F.struct(D0().alias("sx"), D0().alias("sy"), D0().alias("sxx"), D0().alias("sxy"))
    return F.aggregate(F.sequence(F.lit(2), F.greatest(n, F.lit(2))), zero, step, finish)


def ar1_forecast_from_fit(fit: Column, ys: Column, h=12) -> Column:
    """Sum of h recursive AR(1) steps from the last value; h * mean when the slope is undefined."""
    a, b = fit["intercept"], fit["slope"]
    path = F.aggregate(F.sequence(F.lit(1), F.lit(h)),
                       F.struct(F.try_element_at(ys, F.lit(-1)).alias("prev"), D0().alias("total")),
                       lambda s, j: F.struct((a + b * s["prev"]).alias("prev"),
                                             (s["total"] + a + b * s["prev"]).alias("total")),
                       lambda s: s["total"])
    return F.when(b.isNull(), F.lit(float(h)) * fit["mean"]).otherwise(path)


def ar1_forecast(ys: Column, h=12) -> Column:
    return _let(ar1_fit(ys), lambda fit: ar1_forecast_from_fit(fit, ys, h))
