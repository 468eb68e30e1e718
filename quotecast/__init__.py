"""quotecast: price-stream ingestion, cleaning, resampling and forecasting on Spark.

Every operator is a ``DataFrame -> DataFrame`` function that processes all
symbols (or symbol pairs) at once.  Jobs in :mod:`quotecast.plans` compose the
operators over a folder of Parquet tables; :mod:`quotecast.streaming` holds the
Structured Streaming jobs.
"""
