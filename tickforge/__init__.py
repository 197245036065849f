"""tickforge: market trade analytics on Spark.

Turns a log of raw trade messages into clean ticks, OHLCV candles, VWAP and
dispersion statistics, symbol profiles, downsampled price series and market
boards; matches live ticks against user alert rules; scores ticks with
pluggable forecasts; and keeps serving tables and a Parquet lake up to date.

Everything is expressed with the DataFrame and Structured Streaming APIs so
that Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
