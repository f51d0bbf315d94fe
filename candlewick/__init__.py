"""candlewick: Spark jobs for a crypto market-data feed.

Split the mixed exchange feed by message kind, decode trades, candles and
ticker statistics into typed tables, land them with checkpointed Structured
Streaming queries, and build the time-series datasets behind price charts.
"""

__version__ = "0.1.0"
