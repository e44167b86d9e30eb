"""freshet: point-in-time forecasting features and seasonal volume forecasts on Spark.

The library turns raw river, snow-station, sensor, grid, climate-index and outlook tables
into one feature table of site x issue date that only uses data visible before each issue
date, and then trains, scores and checks seasonal volume quantile forecasts.  Every job is a
lazy DataFrame plan; nothing is collected to the driver except model fitting inside
``pyspark.ml``.

Layout:

* ``freshet.functions``  column expressions (dates, geodesy, projections, losses)
* ``freshet.sources``    readers, cleaners, text parsers and sinks for the raw tables
* ``freshet.operators``  reusable operators Spark lacks (as-of join, spatial cell joins,
  last-rows summaries, interquartile fences, month spines, rasters)
* ``freshet.plans``      the jobs: one function ``name(spark, data_dir)`` per job plus the
  DataFrame-level building blocks they are made of
* ``freshet.streaming``  incremental loads of arriving sensor readings
"""

__version__ = "0.1.0"
