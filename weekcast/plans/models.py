"""Series, classification, forecasting and evaluation queries over the weekly mart.

``SeriesPlan`` starts from the vpn-week sales of the mart (or any DataFrame
with vpn, order_week, qty) and derives the train/test split, dense series,
classifications, every forecaster, the hold-out reports and the routed
prediction. The dense training arrays are built once per plan and shared by
all forecasters of that plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.calendar import sales_period
from weekcast.functions.metrics import ape, publish_round
from weekcast.operators import classify as cl
from weekcast.operators import evaluate as ev
from weekcast.operators import forecast as fc
from weekcast.operators.publish import require_same_vpns
from weekcast.operators import series as se
from weekcast.params import DEFAULT_CUTOFF, HORIZON_WEEKS, Split, shift_months
from weekcast.plans.mart import MartPlan


class SeriesPlan:
    """Forecasting plan for one weekly sales table and cutoff.

    Everything per vpn derives from ``profile`` (one shuffle on vpn): the
    validity flag, dense training and refit series, hold-out totals, velocity
    and every model are projections of that one row, so the combined report
    and the routed prediction need no joins or unions between per-model
    results.
    """

    def __init__(self, weekly: DataFrame, cutoff=DEFAULT_CUTOFF, train_end=None, horizon: int = HORIZON_WEEKS,
                 model_steps: int | None = None, gap_days: int = 0, pad_to_end: bool = False):
        """``model_steps`` (default: the horizon) is the number of weekly steps the smoothing
        and Croston forecasts sum; velocity always covers the horizon. Passing
        horizon - 1 reproduces a forecast over ``range(1, horizon)``. ``gap_days``
        starts the test window after train_end (``Split.from_cutoff``).
        ``pad_to_end`` runs every dense series on to its cut date with zeros
        after the last sale, instead of ending at the last sale."""
        self.weekly = weekly.select("vpn", "order_week", F.col("qty").cast("double").alias("qty"))
        self.split = Split.from_cutoff(cutoff, train_end, gap_days)
        self.pad = pad_to_end
        self.h = horizon
        self.model_h = horizon if model_steps is None else model_steps

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, **kw) -> "SeriesPlan":
        return cls(MartPlan(spark, data_dir, cutoff).vpn_weekly_sales, cutoff, **kw)

    # ------------------------------------------------------------ profile and columns of it

    @cached_property
    def profile(self) -> DataFrame:
        return se.series_profile(self.weekly)

    def valid_flag(self, min_rows: int = 3):
        return ((F.col("first_week") <= F.lit(self.split.valid_first_week_limit))
                & (F.col("n_rows") > min_rows))

    def gt_col(self):
        return se.weeks_total(self.split.test_start, self.split.test_end)

    def velocity_col(self, end):
        """h x mean weekly qty of the dense series cut to weeks <= end; NULL when it is empty."""
        n = se.dense_length(end, self.pad)
        return F.lit(float(self.h)) * F.try_divide(se.weeks_total(None, end), F.nullif(n, F.lit(0)).cast("double"))

    # ------------------------------------------------------------ split and series

    def train_test_split(self) -> DataFrame:
        s = self.split
        return self.weekly.agg(F.min("order_week").alias("train_start")).select(
            "train_start", F.lit(s.train_end).alias("train_end"), F.lit(s.test_start).alias("test_start"),
            F.lit(s.test_end).alias("test_end"), F.lit(s.predict_end).alias("predict_end"))

    @cached_property
    def valid(self) -> DataFrame:
        return self.profile.where(self.valid_flag()).select("vpn", "first_week", "n_rows")

    def arrays(self, end, valid_only: bool = True) -> DataFrame:
        prof = self.profile.where(self.valid_flag()) if valid_only else self.profile
        return prof.select("vpn", "first_week", "last_week", "n_rows", se.dense_length(end, self.pad).alias("n"),
                           se.dense_upto(end, self.pad).alias("ys"))

    @cached_property
    def train_arrays(self) -> DataFrame:
        return self.arrays(self.split.train_end)

    @cached_property
    def full_arrays(self) -> DataFrame:
        """Valid series refitted up to the cutoff (prediction mode)."""
        return self.arrays(self.split.cutoff)

    def spine_dynamic(self, end=None) -> DataFrame:
        return se.spine_dynamic(self.weekly, end or self.split.train_end)

    def spine_fixed(self, end, start=None) -> DataFrame:
        return se.spine_fixed(self.weekly, end, start)

    # ------------------------------------------------------------ classification

    def adi_cv(self) -> DataFrame:
        return cl.adi_cv(self.weekly, self.split.train_end)

    @cached_property
    def trend_classification(self) -> DataFrame:
        return cl.trend_classification(self.weekly, self.split.train_end)

    @cached_property
    def history_flag(self) -> DataFrame:
        return cl.history_flag(self.weekly, self.split.train_end)

    def trend_class_counts(self) -> DataFrame:
        return cl.class_counts(self.trend_classification)

    # ------------------------------------------------------------ velocity and ground truth

    @cached_property
    def ground_truth(self) -> DataFrame:
        return self.profile.select("vpn", self.gt_col().alias("gt"))

    def velocity(self, end) -> DataFrame:
        return (self.profile.select("vpn", self.velocity_col(end).alias("sales_vel_pred"))
                .select("vpn", (F.col("sales_vel_pred") / float(self.h)).alias("weekly_sales"), "sales_vel_pred"))

    @cached_property
    def velocity_train(self) -> DataFrame:
        return self.velocity(self.split.train_end)

    @cached_property
    def velocity_predict(self) -> DataFrame:
        return self.velocity(self.split.cutoff)

    @cached_property
    def velocity_report(self) -> DataFrame:
        return (self.profile.select("vpn", self.gt_col().alias("gt"),
                                    self.velocity_col(self.split.train_end).alias("sales_vel_pred"))
                .select("vpn", "gt", "sales_vel_pred", ape("sales_vel_pred", "gt").alias("vel_mape")))

    def velocity_prediction(self) -> DataFrame:
        return self.profile.select("vpn", publish_round(self.velocity_col(self.split.cutoff)).alias("predicted_qty"))

    def velocity_with_history(self) -> DataFrame:
        """The velocity prediction with each vpn's history class up to the training end, from one row per vpn."""
        end = self.split.train_end
        return self.profile.select("vpn", publish_round(self.velocity_col(self.split.cutoff)).alias("predicted_qty"), se.dense_length(end).alias("n")).select(
            "vpn", "predicted_qty", cl.history_class("n").alias("history"), F.lit(end).cast("date").alias("train_end"))

    # ------------------------------------------------------------ forecasters on training arrays

    def _forecast(self, arrays: DataFrame, expr, extra=()) -> DataFrame:
        return arrays.select("vpn", expr.alias("predicted_qty"), *extra)

    def croston(self, arrays=None) -> DataFrame:
        return self._forecast(arrays if arrays is not None else self.train_arrays,
                              fc.croston_forecast(F.col("ys"), self.model_h))

    def tsb(self, arrays=None) -> DataFrame:
        return self._forecast(arrays if arrays is not None else self.train_arrays,
                              fc.tsb_forecast(F.col("ys"), self.h))

    def ses(self, alpha=0.1, arrays=None) -> DataFrame:
        arr = arrays if arrays is not None else self.train_arrays
        return (arr.select("vpn", fc.ses_state(F.col("ys"), alpha).alias("st"))
                .select("vpn", (F.lit(float(self.h)) * F.col("st.l")).alias("predicted_qty"),
                        F.col("st.sse").alias("sse")))

    def trend(self, alpha=0.3, beta=0.1, phi=1.0, arrays=None) -> DataFrame:
        arr = arrays if arrays is not None else self.train_arrays
        return (arr.where(F.size("ys") >= 2)
                .select("vpn", fc.trend_state(F.col("ys"), alpha, beta, phi).alias("st"))
                .select("vpn", fc.level_trend_total(F.col("st"), self.h, phi).alias("predicted_qty"),
                        F.col("st.sse").alias("sse")))

    def ets_choice(self, arrays=None) -> DataFrame:
        arr = arrays if arrays is not None else self.train_arrays
        return (arr.select("vpn", fc.ets_auto(F.col("ys"), self.model_h).alias("e"))
                .select("vpn", F.col("e.predicted_qty").alias("predicted_qty"),
                        F.col("e.model").alias("model"), F.col("e.alpha").alias("alpha"),
                        F.col("e.beta").alias("beta"), F.col("e.phi").alias("phi"),
                        F.col("e.sse").alias("sse"), F.col("e.aicc").alias("aicc")))

    def adida(self, arrays=None) -> DataFrame:
        arr = arrays if arrays is not None else self.train_arrays
        return arr.select("vpn", fc.adida_forecast(F.col("ys"), self.h).alias("predicted_qty"),
                          fc.aggregation_level(F.col("ys")).alias("level"))

    def imapa(self, arrays=None) -> DataFrame:
        arr = arrays if arrays is not None else self.train_arrays
        return arr.select("vpn", fc.imapa_forecast(F.col("ys"), self.h).alias("predicted_qty"),
                          fc.aggregation_level(F.col("ys")).alias("level"))

    def ar1(self, min_weeks: int = 24) -> DataFrame:
        """AR(1) on training series longer than ``min_weeks`` weeks (all vpns, valid or not)."""
        arr = self.arrays(self.split.train_end, valid_only=False).where(F.col("n") > min_weeks)
        return (arr.select("vpn", "ys", fc.ar1_fit(F.col("ys")).alias("fit"))
                .select("vpn", fc.ar1_forecast_from_fit(F.col("fit"), F.col("ys"), self.h).alias("predicted_qty"),
                        F.col("fit.intercept").alias("intercept"), F.col("fit.slope").alias("slope")))

    # ------------------------------------------------------------ reports and choice

    def report(self, forecasts: DataFrame) -> DataFrame:
        return ev.model_report(forecasts, self.ground_truth)

    def _scored(self) -> DataFrame:
        """Per vpn: hold-out actuals, velocity, smoothing and Croston forecasts (valid vpns only) and errors."""
        ys = F.col("ys")
        fitted = self.profile.select(
            "vpn", "first_week", "last_week", "weeks", self.valid_flag().alias("valid"), self.gt_col().alias("gt"),
            self.velocity_col(self.split.train_end).alias("sales_vel_pred"),
            se.dense_upto(self.split.train_end, self.pad).alias("ys"))
        fitted = fitted.select(
            "*", F.when(F.col("valid"), fc.ets_auto(ys, self.model_h)["predicted_qty"]).alias("ets_predicted_qty"),
            F.when(F.col("valid"), fc.croston_forecast(ys, self.model_h)).alias("croston_predicted_qty")).drop("ys")
        scored = fitted.select(
            "*", ape("sales_vel_pred", "gt").alias("vel_mape"), ape("ets_predicted_qty", "gt").alias("ets_mape"),
            ape("croston_predicted_qty", "gt").alias("croston_mape"))
        return scored.withColumn("best_model", ev.best_model_column("vel_mape", "ets_mape", "croston_mape"))

    @cached_property
    def best_model_report(self) -> DataFrame:
        """Velocity, automatic smoothing and Croston scored on the hold-out, best per vpn (one pass)."""
        return self._scored().select(*ev.BEST_REPORT_COLUMNS)

    def best_model(self) -> DataFrame:
        return self.best_model_report.select("vpn", "best_model")

    def routed_prediction(self, best: DataFrame | None = None) -> DataFrame:
        """Refit the chosen model of each valid vpn to the cutoff and forecast; velocity elsewhere.

        Without ``best`` the choice is made in the same pass over the profile;
        with it (vpn, best_model), the given choice is joined on vpn.
        """
        if best is None:
            rows = self._scored().select("vpn", "first_week", "last_week", "weeks", "valid", "best_model")
        else:
            rows = (self.profile.select("vpn", "first_week", "last_week", "weeks", self.valid_flag().alias("valid"))
                    .join(best.select("vpn", "best_model"), "vpn", "left"))
        cutoff = self.split.cutoff
        rows = rows.select("vpn", "valid", "best_model", se.dense_upto(cutoff, self.pad).alias("ys"),
                           self.velocity_col(cutoff).alias("sales_vel_pred"))
        ys = F.col("ys")
        use_ets = F.col("valid") & (F.col("best_model") == "ets")
        use_croston = F.col("valid") & (F.col("best_model") == "croston")
        predicted = (F.when(use_ets, fc.ets_auto(ys, self.model_h)["predicted_qty"])
                     .when(use_croston, fc.croston_forecast(ys, self.model_h))
                     .otherwise(F.col("sales_vel_pred")))
        model = F.when(use_ets, "ets").when(use_croston, "croston").otherwise("sales_vel")
        return rows.select("vpn", publish_round(predicted).alias("predicted_qty"), model.alias("model"))

    def sales_period_tag(self) -> DataFrame:
        return self.weekly.select("vpn", "order_week", "qty", sales_period("order_week").alias("sales_period"))


def prediction_consistency(predictions: DataFrame, weekly: DataFrame) -> DataFrame:
    """vpns in exactly one of the two sets: side 'prediction_only' or 'sales_only'."""
    p = predictions.select("vpn").distinct().withColumn("_p", F.lit(True))
    v = weekly.select("vpn").distinct().withColumn("_v", F.lit(True))
    both = p.join(v, "vpn", "full")
    return (both.where(F.col("_p").isNull() | F.col("_v").isNull())
            .select("vpn", F.when(F.col("_v").isNull(), "prediction_only").otherwise("sales_only").alias("side")))


# ---------------------------------------------------------------- queries

def _plan(spark, data_dir, cutoff=DEFAULT_CUTOFF) -> SeriesPlan:
    return SeriesPlan.from_tables(spark, data_dir, cutoff)


def train_test_split(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Training, test and prediction window dates derived from the cutoff."""
    return _plan(spark, data_dir, cutoff).train_test_split()


def spine_dynamic(spark, data_dir, cutoff=DEFAULT_CUTOFF, end=None):
    """Dense weekly series per vpn from its own first to last sales week, cut at ``end`` (default train end)."""
    return _plan(spark, data_dir, cutoff).spine_dynamic(end)


def spine_fixed(spark, data_dir, cutoff=DEFAULT_CUTOFF, end=None, start=None):
    """Dense weekly series for every vpn over one shared window; ``end`` defaults to the train end."""
    plan = _plan(spark, data_dir, cutoff)
    return plan.spine_fixed(end or plan.split.train_end, start)


def valid_series(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """vpns with enough history to fit models."""
    return _plan(spark, data_dir, cutoff).valid


def adi_cv(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Average demand interval and squared coefficient of variation per vpn."""
    return _plan(spark, data_dir, cutoff).adi_cv()


def trend_class_counts(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Number of vpns per demand class and per history class."""
    return _plan(spark, data_dir, cutoff).trend_class_counts()


def ground_truth(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Actual hold-out quantity per vpn."""
    return _plan(spark, data_dir, cutoff).ground_truth


def velocity_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF, mode="train"):
    """Mean weekly demand per vpn times the horizon (train end in train mode, cutoff in predict mode)."""
    plan = _plan(spark, data_dir, cutoff)
    return plan.velocity_train if mode == "train" else plan.velocity_predict


def velocity_report(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Hold-out accuracy of the velocity forecast per vpn."""
    return _plan(spark, data_dir, cutoff).velocity_report


def velocity_prediction(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Published 12-week velocity quantity per vpn, rounded half to even and never negative."""
    return _plan(spark, data_dir, cutoff).velocity_prediction()


def croston_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Croston 12-week forecast per valid vpn."""
    return _plan(spark, data_dir, cutoff).croston()


def tsb_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Teunter-Syntetos-Babai 12-week forecast per valid vpn."""
    return _plan(spark, data_dir, cutoff).tsb()


def ses_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF, alpha=0.1):
    """Simple exponential smoothing 12-week forecast per valid vpn."""
    return _plan(spark, data_dir, cutoff).ses(alpha)


def holt_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF, alpha=0.3, beta=0.1):
    """Holt linear-trend 12-week forecast per valid vpn."""
    return _plan(spark, data_dir, cutoff).trend(alpha, beta, 1.0)


def damped_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF, alpha=0.3, beta=0.1, phi=0.9):
    """Damped-trend 12-week forecast per valid vpn."""
    return _plan(spark, data_dir, cutoff).trend(alpha, beta, phi)


def ets_choice(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Automatically chosen exponential-smoothing 12-week forecast per valid vpn."""
    return _plan(spark, data_dir, cutoff).ets_choice()


def adida_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Aggregate-disaggregate intermittent 12-week forecast per valid vpn."""
    return _plan(spark, data_dir, cutoff).adida()


def imapa_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Multiple-aggregation intermittent 12-week forecast per valid vpn."""
    return _plan(spark, data_dir, cutoff).imapa()


def ar1_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """First-order autoregressive 12-week forecast for vpns with more than 24 training weeks."""
    return _plan(spark, data_dir, cutoff).ar1().select("vpn", "predicted_qty")


def croston_report(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Hold-out accuracy of the Croston forecast per valid vpn."""
    plan = _plan(spark, data_dir, cutoff)
    return plan.report(plan.croston())


def best_model(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Model with the lowest hold-out error per vpn among velocity, smoothing and Croston."""
    return _plan(spark, data_dir, cutoff).best_model()


def best_model_report(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Wide report of actuals, the three forecasts, their errors and the chosen model per vpn."""
    return _plan(spark, data_dir, cutoff).best_model_report


def routed_prediction(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Chosen model refitted to the cutoff per vpn, velocity for the rest, rounded and clamped."""
    return _plan(spark, data_dir, cutoff).routed_prediction()


def vpn_weekly_sales_count(spark, data_dir, cutoff=DEFAULT_CUTOFF) -> int:
    """Number of distinct vpns in the weekly sales of the mart."""
    return _plan(spark, data_dir, cutoff).weekly.select("vpn").distinct().count()


def sales_period_tag(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Weekly vpn sales tagged 1 in sale months (June, December), else 0."""
    return _plan(spark, data_dir, cutoff).sales_period_tag()


def prediction_consistency_check(spark, data_dir, cutoff=DEFAULT_CUTOFF, raise_on_mismatch=True):
    """vpns of the velocity prediction and of the weekly sales that are not in both sets.

    Any row is an error: with ``raise_on_mismatch`` the check raises instead of returning it.
    """
    plan = _plan(spark, data_dir, cutoff)
    mismatch = prediction_consistency(plan.velocity_prediction(), plan.weekly)
    if raise_on_mismatch:
        require_same_vpns(mismatch)
    return mismatch


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations at the default cutoff: dense series from
# generate_series, statistics from stddev_pop, and the recursive forecasters as
# recursive CTEs stepping through the week list one element at a time.

_S = Split.from_cutoff(DEFAULT_CUTOFF)
_T_SQL = f"DATE '{_S.train_end.isoformat()}'"
_C_SQL2 = f"DATE '{_S.cutoff.isoformat()}'"
_LIMIT_SQL = f"DATE '{_S.valid_first_week_limit.isoformat()}'"


def _series_ctes(end_sql: str, limit_sql: str = _LIMIT_SQL) -> str:
    return f"""
bounds AS (SELECT vpn, min(order_week) AS first_week, max(order_week) AS last_week, count(*) AS n_rows
           FROM vpn_weekly_sales GROUP BY 1),
spine AS (
  SELECT b.vpn, CAST(g.week AS DATE) AS week
  FROM bounds b, LATERAL generate_series(CAST(b.first_week AS TIMESTAMP),
                                         CAST(least(b.last_week, {end_sql}) AS TIMESTAMP),
                                         INTERVAL 7 DAY) AS g(week)),
dense AS (
  SELECT s.vpn, s.week, coalesce(w.qty, 0) AS qty FROM spine s
  LEFT JOIN vpn_weekly_sales w ON s.vpn = w.vpn AND s.week = w.order_week),
valid AS (SELECT vpn, first_week, n_rows FROM bounds WHERE first_week <= {limit_sql} AND n_rows > 3),
arr AS (SELECT d.vpn, list(d.qty ORDER BY d.week) AS ys FROM dense d
        WHERE d.vpn IN (SELECT vpn FROM valid) GROUP BY 1)"""


def _with(*blocks: str) -> str:
    from weekcast.plans.mart import MART_CTES_SQL
    return "WITH RECURSIVE " + ",\n".join([MART_CTES_SQL.strip()] + [b.strip() for b in blocks])


_TRAIN = _series_ctes(_T_SQL)
_PREDICT = _series_ctes(_C_SQL2)

_STATS_CTE = """
stats AS (
  SELECT b.vpn, count(d.week) AS n, count(d.week) FILTER (WHERE d.qty > 0) AS k,
         sum(d.qty) AS total, avg(d.qty) AS mean, stddev_pop(d.qty) AS sd
  FROM bounds b LEFT JOIN dense d ON b.vpn = d.vpn GROUP BY 1),
adi_cv AS (
  SELECT vpn, n, k,
         CASE WHEN k = 0 THEN -1.0 ELSE n / k END AS adi,
         CASE WHEN n = 0 OR mean <= 0 THEN NULL ELSE power(sd / mean, 2) END AS cv2
  FROM stats)"""

def _gt_cte(start_sql: str, end_sql: str) -> str:
    return f"""
ground_truth AS (
  SELECT vpn, CAST(coalesce(sum(qty) FILTER (WHERE order_week BETWEEN {start_sql} AND {end_sql}), 0) AS DOUBLE) AS gt
  FROM vpn_weekly_sales GROUP BY 1)"""


_GT_CTE = _gt_cte(_T_SQL, _C_SQL2)

_VEL_CTE = """
velocity AS (
  SELECT vpn, CASE WHEN n > 0 THEN total / n END AS weekly_sales,
         12 * CASE WHEN n > 0 THEN total / n END AS sales_vel_pred FROM stats)"""

TRAIN_TEST_SPLIT_SQL = _with(f"""
x AS (SELECT 1)
SELECT (SELECT min(order_week) FROM vpn_weekly_sales) AS train_start, {_T_SQL} AS train_end,
       {_T_SQL} AS test_start, {_C_SQL2} AS test_end, DATE '{_S.predict_end.isoformat()}' AS predict_end""")

SPINE_DYNAMIC_SQL = _with(_TRAIN, "x AS (SELECT 1) SELECT vpn, week, CAST(qty AS DOUBLE) AS qty FROM dense")

SPINE_FIXED_SQL = _with(f"""
g AS (SELECT CAST(week AS DATE) AS week FROM generate_series(
        CAST((SELECT min(order_week) FROM vpn_weekly_sales) AS TIMESTAMP),
        CAST((SELECT max(order_week) FROM vpn_weekly_sales) AS TIMESTAMP), INTERVAL 7 DAY) AS t(week)),
v AS (SELECT DISTINCT vpn FROM vpn_weekly_sales)
SELECT v.vpn, g.week, CAST(coalesce(w.qty, 0) AS DOUBLE) AS qty FROM v, g
LEFT JOIN vpn_weekly_sales w ON w.vpn = v.vpn AND w.order_week = g.week
WHERE g.week <= {_T_SQL}""")

VALID_SERIES_SQL = _with(_TRAIN, "x AS (SELECT 1) SELECT * FROM valid")

ADI_CV_SQL = _with(_TRAIN, _STATS_CTE, "x AS (SELECT 1) SELECT * FROM adi_cv")

_CLASS_CTE = """
classified AS (
  SELECT vpn,
         CASE WHEN adi = -1 THEN 'zero_ts'
              WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth'
              WHEN adi < 1.32 THEN 'irregular'
              WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS trend_class,
         CASE WHEN n >= 24 THEN 'history>=6months'
              WHEN n >= 12 THEN '3months<=history<6months' ELSE 'history<3months' END AS history
  FROM adi_cv)"""

TREND_CLASS_COUNTS_SQL = _with(_TRAIN, _STATS_CTE, _CLASS_CTE, """
x AS (SELECT 1)
SELECT 'trend_class' AS kind, trend_class AS label, count(*) AS n FROM classified GROUP BY 2
UNION ALL
SELECT 'history' AS kind, history AS label, count(*) AS n FROM classified GROUP BY 2""")

TREND_CLASSIFICATION_SQL = _with(_TRAIN, _STATS_CTE, _CLASS_CTE, f"""
x AS (SELECT 1) SELECT vpn, trend_class, history, {_T_SQL} AS train_end FROM classified""")

HISTORY_FLAG_SQL = _with(_TRAIN, _STATS_CTE, _CLASS_CTE, f"""
x AS (SELECT 1) SELECT vpn, history, {_T_SQL} AS train_end FROM classified""")

GROUND_TRUTH_SQL = _with(_GT_CTE, "x AS (SELECT 1) SELECT * FROM ground_truth")

VELOCITY_FORECAST_SQL = _with(_TRAIN, _STATS_CTE, _VEL_CTE, "x AS (SELECT 1) SELECT * FROM velocity")

VELOCITY_REPORT_SQL = _with(_TRAIN, _STATS_CTE, _VEL_CTE, _GT_CTE, """
x AS (SELECT 1)
SELECT g.vpn, g.gt, v.sales_vel_pred, abs(v.sales_vel_pred / nullif(g.gt, 0) - 1) * 100 AS vel_mape
FROM ground_truth g LEFT JOIN velocity v ON g.vpn = v.vpn""")

VELOCITY_PREDICTION_SQL = _with(_PREDICT, _STATS_CTE, _VEL_CTE, """
x AS (SELECT 1)
SELECT vpn, CASE WHEN sales_vel_pred IS NULL OR isnan(sales_vel_pred) OR round_even(sales_vel_pred, 0) < 0
                 THEN 0.0 ELSE round_even(sales_vel_pred, 0) END AS predicted_qty
FROM velocity""")

SALES_PERIOD_TAG_SQL = _with("""
x AS (SELECT 1)
SELECT vpn, order_week, qty, CAST(month(order_week) IN (6, 12) AS INTEGER) AS sales_period
FROM vpn_weekly_sales""")

PREDICTION_CONSISTENCY_SQL = _with(_PREDICT, _STATS_CTE, _VEL_CTE, """
p AS (SELECT DISTINCT vpn FROM velocity), v AS (SELECT DISTINCT vpn FROM vpn_weekly_sales)
SELECT vpn, 'prediction_only' AS side FROM p WHERE vpn NOT IN (SELECT vpn FROM v)
UNION ALL SELECT vpn, 'sales_only' AS side FROM v WHERE vpn NOT IN (SELECT vpn FROM p)""")

_CROSTON_CTE = """
croston(vpn, i, n, ys, q, p, gap) AS (
  SELECT vpn, 0, len(ys), ys, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(1 AS DOUBLE) FROM arr
  UNION ALL
  SELECT vpn, i + 1, n, ys,
         CASE WHEN ys[i + 1] > 0 THEN CASE WHEN q IS NULL THEN ys[i + 1] ELSE 0.1 * ys[i + 1] + 0.9 * q END ELSE q END,
         CASE WHEN ys[i + 1] > 0 THEN CASE WHEN p IS NULL THEN gap ELSE 0.1 * gap + 0.9 * p END ELSE p END,
         CASE WHEN ys[i + 1] > 0 THEN 1.0 ELSE gap + 1 END
  FROM croston WHERE i < n),
croston_forecast AS (
  SELECT vpn, CASE WHEN q IS NULL THEN 0.0 ELSE 12 * q / p END AS predicted_qty FROM croston WHERE i = n)"""

CROSTON_FORECAST_SQL = _with(_TRAIN, _CROSTON_CTE, "x AS (SELECT 1) SELECT * FROM croston_forecast")

CROSTON_REPORT_SQL = _with(_TRAIN, _CROSTON_CTE, _GT_CTE, """
x AS (SELECT 1)
SELECT c.vpn, g.gt AS actual, c.predicted_qty AS predicted,
       abs(c.predicted_qty / nullif(g.gt, 0) - 1) * 100 AS ape
FROM croston_forecast c JOIN ground_truth g ON c.vpn = g.vpn""")

_TSB_CTE = """
tsb(vpn, i, n, ys, z, p) AS (
  SELECT vpn, 0, len(ys), ys, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM arr
  UNION ALL
  SELECT vpn, i + 1, n, ys,
         CASE WHEN ys[i + 1] > 0 THEN CASE WHEN z IS NULL THEN ys[i + 1] ELSE 0.2 * ys[i + 1] + 0.8 * z END ELSE z END,
         CASE WHEN p IS NULL THEN CASE WHEN ys[i + 1] > 0 THEN 1.0 ELSE 0.0 END
              ELSE 0.2 * CASE WHEN ys[i + 1] > 0 THEN 1.0 ELSE 0.0 END + 0.8 * p END
  FROM tsb WHERE i < n),
tsb_forecast AS (
  SELECT vpn, CASE WHEN z IS NULL THEN 0.0 ELSE 12 * z * p END AS predicted_qty FROM tsb WHERE i = n)"""

TSB_FORECAST_SQL = _with(_TRAIN, _TSB_CTE, "x AS (SELECT 1) SELECT * FROM tsb_forecast")

SES_FORECAST_SQL = _with(_TRAIN, """
ses(vpn, i, n, ys, l, sse) AS (
  SELECT vpn, 1, len(ys), ys, ys[1], CAST(0 AS DOUBLE) FROM arr WHERE len(ys) >= 1
  UNION ALL
  SELECT vpn, i + 1, n, ys, l + 0.1 * (ys[i + 1] - l), sse + (ys[i + 1] - l) * (ys[i + 1] - l)
  FROM ses WHERE i < n)
SELECT vpn, 12 * l AS predicted_qty, sse FROM ses WHERE i = n""")


def _trend_sql(phi: float) -> str:
    steps = sum(sum(phi ** i for i in range(1, j + 1)) for j in range(1, 13))
    return _with(_TRAIN, f"""
tr(vpn, i, n, ys, l, b, sse) AS (
  SELECT vpn, 2, len(ys), ys, ys[1], ys[2] - ys[1], CAST(0 AS DOUBLE) FROM arr WHERE len(ys) >= 2
  UNION ALL
  SELECT vpn, i + 1, n, ys,
         l + {phi!r} * b + 0.3 * (ys[i + 1] - (l + {phi!r} * b)),
         {phi!r} * b + 0.3 * 0.1 * (ys[i + 1] - (l + {phi!r} * b)),
         sse + power(ys[i + 1] - (l + {phi!r} * b), 2)
  FROM tr WHERE i < n)
SELECT vpn, 12 * l + b * {steps!r} AS predicted_qty, sse FROM tr WHERE i = n""")


HOLT_FORECAST_SQL = _trend_sql(1.0)
DAMPED_FORECAST_SQL = _trend_sql(0.9)


def _ets_choice_cte() -> str:
    """CTE ``ets_choice``: every grid candidate folded per series, scored by AICc, first minimum kept."""
    grid = ([("ses", a, None, None, fc.ETS_K["ses"]) for a in fc.SES_ALPHAS]
            + [("holt", a, b, 1.0, fc.ETS_K["holt"]) for a in fc.TREND_ALPHAS for b in fc.TREND_BETAS]
            + [("damped", a, b, p, fc.ETS_K["damped"])
               for a in fc.TREND_ALPHAS for b in fc.TREND_BETAS for p in fc.DAMPED_PHIS])

    def lit(x):
        return "CAST(NULL AS DOUBLE)" if x is None else f"CAST({x!r} AS DOUBLE)"

    rows = ",\n    ".join(
        f"({i}, '{m}', {lit(a)}, {lit(b)}, {lit(p)}, {k}.0, {fc.damped_steps(1.0 if p is None else p, 12)!r})"
        for i, (m, a, b, p, k) in enumerate(grid))
    return f"""
grid(ord, model, alpha, beta, phi, k, steps) AS (VALUES
    {rows}),
cand AS (SELECT a.vpn, a.ys, CAST(len(a.ys) AS DOUBLE) AS n, g.* FROM arr a, grid g),
fold(vpn, ord, i, ys, alpha, beta_f, phi_f, l, b, sse) AS (
  SELECT vpn, ord, CASE WHEN model = 'ses' THEN 1 ELSE 2 END, ys, alpha, coalesce(beta, 0.0),
         CASE WHEN model = 'ses' THEN 0.0 ELSE phi END,
         ys[1], CASE WHEN model = 'ses' THEN 0.0 ELSE ys[2] - ys[1] END, CAST(0 AS DOUBLE)
  FROM cand WHERE model = 'ses' OR len(ys) >= 2
  UNION ALL
  SELECT vpn, ord, i + 1, ys, alpha, beta_f, phi_f,
         l + phi_f * b + alpha * (ys[i + 1] - (l + phi_f * b)),
         phi_f * b + alpha * beta_f * (ys[i + 1] - (l + phi_f * b)),
         sse + (ys[i + 1] - (l + phi_f * b)) * (ys[i + 1] - (l + phi_f * b))
  FROM fold WHERE i < len(ys)),
scored AS (
  SELECT c.vpn, c.ord, c.model, c.alpha, c.beta, c.phi, f.sse, c.n,
         CASE WHEN c.n - c.k - 1 > 0
              THEN c.n * ln(greatest(f.sse / c.n, 1e-12)) + 2 * c.k + 2 * c.k * (c.k + 1) / (c.n - c.k - 1)
              ELSE CAST('Infinity' AS DOUBLE) END AS aicc,
         12 * f.l + f.b * c.steps AS predicted_qty, f.l AS level, f.b AS trend
  FROM cand c JOIN fold f ON f.vpn = c.vpn AND f.ord = c.ord AND f.i = len(c.ys)),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vpn ORDER BY aicc, ord) AS rn FROM scored) WHERE rn = 1),
ets_fit AS (
  SELECT b.vpn, b.predicted_qty, b.model, b.alpha, b.beta, b.phi, b.sse, b.aicc, b.level, b.trend, b.n
  FROM best b),
ets_choice AS (SELECT vpn, predicted_qty, model, alpha, beta, phi, sse, aicc FROM ets_fit)"""


ETS_CHOICE_SQL = _with(_TRAIN, _ets_choice_cte(), "x AS (SELECT 1) SELECT * FROM ets_choice")

# Aggregation level per series, bucket sums for every size 1..level, SES over
# each bucket series for each alpha (lowest SSE kept, ties to the first alpha),
# and the per-week rate of each size.
_AGGREGATION_CTE = f"""
lvl AS (
  SELECT vpn, ys, len(ys) AS n, len(list_filter(ys, lambda y: y > 0)) AS k,
         CASE WHEN len(list_filter(ys, lambda y: y > 0)) > 0
              THEN greatest(CAST(round_even(len(ys) / len(list_filter(ys, lambda y: y > 0)), 0) AS INTEGER), 1) END
           AS level
  FROM arr),
sizes AS (SELECT vpn, ys, n, level, unnest(range(1, level + 1)) AS sz FROM lvl WHERE level IS NOT NULL),
bucket_rows AS (
  SELECT vpn, sz, level, j,
         list_sum(list_slice(ys, n % sz + j * sz + 1, n % sz + (j + 1) * sz)) AS s
  FROM (SELECT *, unnest(range(0, n // sz)) AS j FROM sizes)),
buckets AS (SELECT vpn, sz, any_value(level) AS level, list(s ORDER BY j) AS bs FROM bucket_rows GROUP BY 1, 2),
alphas(a, a_ord) AS (VALUES {", ".join(f"(CAST({a!r} AS DOUBLE), {i})" for i, a in enumerate(fc.ADIDA_ALPHAS))}),
bses(vpn, sz, a, a_ord, i, bs, l, sse) AS (
  SELECT b.vpn, b.sz, al.a, al.a_ord, 1, b.bs, b.bs[1], CAST(0 AS DOUBLE) FROM buckets b, alphas al
  UNION ALL
  SELECT vpn, sz, a, a_ord, i + 1, bs, l + a * (bs[i + 1] - l), sse + (bs[i + 1] - l) * (bs[i + 1] - l)
  FROM bses WHERE i < len(bs)),
rates AS (
  SELECT vpn, sz, level, l / sz AS rate FROM (
    SELECT s.vpn, s.sz, b.level, s.l,
           row_number() OVER (PARTITION BY s.vpn, s.sz ORDER BY s.sse, s.a_ord) AS rn
    FROM bses s JOIN buckets b ON b.vpn = s.vpn AND b.sz = s.sz WHERE s.i = len(s.bs)) WHERE rn = 1),
adida_forecast AS (
  SELECT l.vpn, coalesce(12 * r.rate, 0.0) AS predicted_qty, l.level
  FROM lvl l LEFT JOIN rates r ON r.vpn = l.vpn AND r.sz = l.level),
imapa_forecast AS (
  SELECT l.vpn, coalesce(12 * m.rate, 0.0) AS predicted_qty, l.level
  FROM lvl l LEFT JOIN (SELECT vpn, avg(rate) AS rate FROM rates GROUP BY 1) m ON m.vpn = l.vpn)"""

ADIDA_FORECAST_SQL = _with(_TRAIN, _AGGREGATION_CTE, "x AS (SELECT 1) SELECT * FROM adida_forecast")
IMAPA_FORECAST_SQL = _with(_TRAIN, _AGGREGATION_CTE, "x AS (SELECT 1) SELECT * FROM imapa_forecast")

# ADIDA, Croston, IMAPA and TSB per valid vpn with the hold-out actuals and
# each model's own percentage error.
INTERMITTENT_EXPERIMENT_SQL = _with(_TRAIN, _AGGREGATION_CTE, _CROSTON_CTE, _TSB_CTE, _GT_CTE, """
x AS (SELECT 1)
SELECT a.vpn, g.gt, ad.predicted_qty AS adida, cr.predicted_qty AS croston, im.predicted_qty AS imapa,
       ts.predicted_qty AS tsb,
       abs(ad.predicted_qty / nullif(g.gt, 0) - 1) * 100 AS adida_ape,
       abs(cr.predicted_qty / nullif(g.gt, 0) - 1) * 100 AS croston_ape,
       abs(im.predicted_qty / nullif(g.gt, 0) - 1) * 100 AS imapa_ape,
       abs(ts.predicted_qty / nullif(g.gt, 0) - 1) * 100 AS tsb_ape
FROM arr a LEFT JOIN ground_truth g ON g.vpn = a.vpn
LEFT JOIN adida_forecast ad ON ad.vpn = a.vpn LEFT JOIN croston_forecast cr ON cr.vpn = a.vpn
LEFT JOIN imapa_forecast im ON im.vpn = a.vpn LEFT JOIN tsb_forecast ts ON ts.vpn = a.vpn""")

ETS_REPORT_SQL = _with(_TRAIN, _ets_choice_cte(), _GT_CTE, """
x AS (SELECT 1)
SELECT e.vpn, g.gt AS actual, e.predicted_qty AS predicted,
       abs(e.predicted_qty / nullif(g.gt, 0) - 1) * 100 AS ape
FROM ets_choice e JOIN ground_truth g ON e.vpn = g.vpn""")

# Hold-out actuals, the three forecasts and their errors per mart vpn, and the
# chosen model: velocity when its error is undefined, else the lowest defined
# error, ties to the earlier of velocity, smoothing, Croston.
_BEST_REPORT_CTE = """
vrep AS (
  SELECT g.vpn, g.gt, v.sales_vel_pred, abs(v.sales_vel_pred / nullif(g.gt, 0) - 1) * 100 AS vel_mape
  FROM ground_truth g LEFT JOIN velocity v ON g.vpn = v.vpn),
wide AS (
  SELECT r.vpn, r.gt, r.sales_vel_pred, r.vel_mape,
         e.predicted_qty AS ets_predicted_qty, abs(e.predicted_qty / nullif(r.gt, 0) - 1) * 100 AS ets_mape,
         c.predicted_qty AS croston_predicted_qty, abs(c.predicted_qty / nullif(r.gt, 0) - 1) * 100 AS croston_mape
  FROM vrep r LEFT JOIN ets_choice e ON e.vpn = r.vpn LEFT JOIN croston_forecast c ON c.vpn = r.vpn),
best_model_report AS (
  SELECT *, CASE
      WHEN vel_mape IS NULL THEN 'sales_vel'
      WHEN (ets_mape IS NULL OR vel_mape <= ets_mape) AND (croston_mape IS NULL OR vel_mape <= croston_mape)
        THEN 'sales_vel'
      WHEN croston_mape IS NULL OR ets_mape <= croston_mape THEN 'ets'
      ELSE 'croston' END AS best_model
  FROM wide)"""

BEST_MODEL_REPORT_SQL = _with(_TRAIN, _STATS_CTE, _VEL_CTE, _GT_CTE, _ets_choice_cte(), _CROSTON_CTE,
                              _BEST_REPORT_CTE, "x AS (SELECT 1) SELECT * FROM best_model_report")

BEST_MODEL_SQL = _with(_TRAIN, _STATS_CTE, _VEL_CTE, _GT_CTE, _ets_choice_cte(), _CROSTON_CTE,
                       _BEST_REPORT_CTE, "x AS (SELECT 1) SELECT vpn, best_model FROM best_model_report")

def _best_report_at(cutoff) -> str:
    """Best-model report of one cutoff over the mart of that cutoff, with a cutoff column."""
    from weekcast.plans.mart import SALES_WINDOW_SQL
    split = Split.from_cutoff(cutoff)
    t, c = f"DATE '{split.train_end.isoformat()}'", f"DATE '{split.cutoff.isoformat()}'"
    limit = f"DATE '{split.valid_first_week_limit.isoformat()}'"
    report = _with(_series_ctes(t, limit), _STATS_CTE, _VEL_CTE, _gt_cte(t, c), _ets_choice_cte(), _CROSTON_CTE,
                   _BEST_REPORT_CTE, f"x AS (SELECT 1) SELECT *, {c} AS cutoff FROM best_model_report")
    return report.replace(SALES_WINDOW_SQL, f"d BETWEEN {c} - 365 AND {c}")


# The train scoring at the cutoff and 1..3 months before it, summarised per
# cutoff and model (median as the lower middle value, like a quantile sketch
# exact at this size).
BACKTEST_SUMMARY_SQL = f"""
WITH reports AS ({" UNION ALL ".join(f"SELECT * FROM ({_best_report_at(shift_months(DEFAULT_CUTOFF, -k))})"
                                     for k in range(4))}),
long AS (
  SELECT cutoff, best_model, 'sales_vel' AS model, vel_mape AS ape FROM reports
  UNION ALL SELECT cutoff, best_model, 'ets', ets_mape FROM reports
  UNION ALL SELECT cutoff, best_model, 'croston', croston_mape FROM reports)
SELECT cutoff, model, count(ape) AS vpns, avg(ape) AS mean_ape, quantile_disc(ape, 0.5) AS median_ape,
       count_if(model = best_model) AS chosen
FROM long GROUP BY 1, 2"""

# Each vpn's chosen model refitted on its series up to the cutoff (valid vpns),
# velocity over the same series for the rest; rounded half to even, never
# negative. The choice comes from the train-mode report; the refits use the
# predict-mode series, so each side is its own subquery.
ROUTED_PREDICTION_SQL = f"""
WITH chosen AS ({BEST_MODEL_SQL}),
refit_ets AS ({_with(_PREDICT, _ets_choice_cte(), "x AS (SELECT 1) SELECT vpn, predicted_qty FROM ets_choice")}),
refit_croston AS ({_with(_PREDICT, _CROSTON_CTE, "x AS (SELECT 1) SELECT * FROM croston_forecast")}),
refit_velocity AS ({_with(_PREDICT, _STATS_CTE, _VEL_CTE, "x AS (SELECT 1) SELECT vpn, sales_vel_pred FROM velocity")}),
routed AS (
  SELECT c.vpn,
         CASE WHEN c.best_model = 'ets' AND e.vpn IS NOT NULL THEN e.predicted_qty
              WHEN c.best_model = 'croston' AND r.vpn IS NOT NULL THEN r.predicted_qty
              ELSE v.sales_vel_pred END AS raw,
         CASE WHEN c.best_model = 'ets' AND e.vpn IS NOT NULL THEN 'ets'
              WHEN c.best_model = 'croston' AND r.vpn IS NOT NULL THEN 'croston'
              ELSE 'sales_vel' END AS model
  FROM chosen c LEFT JOIN refit_ets e ON e.vpn = c.vpn LEFT JOIN refit_croston r ON r.vpn = c.vpn
  LEFT JOIN refit_velocity v ON v.vpn = c.vpn)
SELECT vpn, CASE WHEN raw IS NULL OR isnan(raw) OR round_even(raw, 0) < 0 THEN 0.0 ELSE round_even(raw, 0) END
              AS predicted_qty, model
FROM routed"""

AR1_FORECAST_SQL = _with(_TRAIN, """
arr_all AS (SELECT vpn, list(qty ORDER BY week) AS ys FROM dense GROUP BY 1 HAVING count(*) > 24),
pairs AS (SELECT vpn, ys, unnest(range(2, len(ys) + 1)) AS t FROM arr_all),
fit AS (
  SELECT vpn, any_value(ys) AS ys,
         CASE WHEN var_pop(ys[t - 1]) = 0 THEN NULL ELSE regr_slope(ys[t], ys[t - 1]) END AS b,
         regr_intercept(ys[t], ys[t - 1]) AS a
  FROM pairs GROUP BY 1),
path(vpn, j, a, b, prev, total, ys) AS (
  SELECT vpn, 0, a, b, ys[len(ys)], CAST(0 AS DOUBLE), ys FROM fit
  UNION ALL
  SELECT vpn, j + 1, a, b, a + b * prev, total + a + b * prev, ys FROM path WHERE j < 12 AND b IS NOT NULL)
SELECT vpn, CASE WHEN b IS NULL THEN 12 * list_avg(ys) ELSE total END AS predicted_qty
FROM path WHERE j = 12 OR b IS NULL""")

LEAD_TIME_ADJUST_SQL = _with(_PREDICT, _STATS_CTE, _VEL_CTE, f"""
hist AS (
  SELECT vpn, CASE WHEN n >= 24 THEN 'history>=6months' WHEN n >= 12 THEN '3months<=history<6months'
                   ELSE 'history<3months' END AS history, {_T_SQL} AS train_end
  FROM (SELECT vpn, greatest(0, CAST(floor(date_diff('day', first_week, least(last_week, {_T_SQL})) / 7) AS BIGINT) + 1) AS n
        FROM bounds)),
vp AS (
  SELECT vpn, CASE WHEN sales_vel_pred IS NULL OR round_even(sales_vel_pred, 0) < 0 THEN 0.0
                   ELSE round_even(sales_vel_pred, 0) END AS predicted_qty FROM velocity),
disp AS (
  SELECT vpn, lead_weeks,
         CAST(CASE WHEN min_display = 'Online' THEN 0
                   WHEN regexp_full_match(trim(min_display), '[+-]?[0-9]+') THEN TRY_CAST(trim(min_display) AS INTEGER) END
              * CASE WHEN regexp_full_match(trim(stores), '[+-]?[0-9]+') THEN TRY_CAST(trim(stores) AS INTEGER) END
              AS INTEGER) AS total_display_qty
  FROM business_list WHERE min_display IS NOT NULL)
SELECT vp.vpn, vp.predicted_qty, h.history, h.train_end, d.total_display_qty, d.lead_weeks,
       CASE WHEN d.lead_weeks IS NOT NULL THEN vp.predicted_qty / 12 * d.lead_weeks ELSE vp.predicted_qty END
         AS adjusted_predicted_qty
FROM vp LEFT JOIN hist h ON vp.vpn = h.vpn LEFT JOIN disp d ON vp.vpn = d.vpn""")

ETS_MODEL_TABLE_SQL = _with(_TRAIN, _ets_choice_cte(), f"""
x AS (SELECT 1)
SELECT vpn, model, alpha, beta, phi, level, trend, aicc, CAST(n AS BIGINT) AS n, {_T_SQL} AS trained_to
FROM ets_fit""")

CROSTON_MODEL_TABLE_SQL = _with(_TRAIN, _CROSTON_CTE, f"""
x AS (SELECT 1)
SELECT vpn, 'croston' AS model, CAST(0.1 AS DOUBLE) AS alpha, q, p, CAST(n AS BIGINT) AS n, {_T_SQL} AS trained_to
FROM croston WHERE i = n""")
