"""barlake: a Spark-native pipeline for daily market price bars.

The package turns landed quote-service downloads into a typed raw bar table,
cleans it, computes moving averages, MACD, RSI and trend and volume signals
with Spark window functions, keeps type-2 (slowly changing dimension) history
of price corrections and RSI signals, and publishes everything as Parquet
tables with data-quality checks.

Layout:

* ``barlake.sources``   - reading the landing tables, symbol lists, attempts,
  the offline quote source and wide provider frames.
* ``barlake.functions`` - column expressions (cleaning rule, returns, RSI
  arithmetic, signal labels).
* ``barlake.operators`` - DataFrame -> DataFrame building blocks (staging,
  indicators, signals, history merge, checks, reports, statistics).
* ``barlake.plans``     - jobs that read, compute and publish tables
  atomically (ingest, refresh, history maintenance).
* ``barlake.streaming`` - the same jobs driven run by run from a stream.
"""

__version__ = "0.1.0"
