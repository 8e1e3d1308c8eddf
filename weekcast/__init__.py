"""weekcast: weekly retail demand analytics and forecasting on Spark.

The library turns raw till lines, a daily product feed, the item master and
purchase orders into a weekly demand mart, classifies every vendor product
number (vpn) by demand pattern, fits simple forecasters to all series in
parallel with native Spark expressions, scores them on a hold-out period,
routes each series to its best model and publishes rounded quantities with
stock coverage, display-quantity and lead-time adjustments.

Layout:
    sources/    table readers, report CSV folders, versioned table store
    functions/  column expressions (dates, errors, rounding, calendar tags)
    operators/  DataFrame -> DataFrame building blocks (mart, series, models)
    plans/      runnable queries and jobs taking (spark, data_dir)
    streaming/  Structured Streaming versions of the incremental inputs
    __main__    command line: ``python -m weekcast JOB --data DIR``
"""

__version__ = "0.1.0"
