"""tidemark: a Spark-native market-intelligence engine.

It turns landed exchange trades, news articles and macroeconomic observations
into one enriched row per symbol and minute (price bar, volatility, market-wide
news sentiment and the day's macro snapshot), in batch and as a Structured
Streaming job, and serves history, alerts and latest-value views from the
resulting lake.
"""

__version__ = "0.1.0"
