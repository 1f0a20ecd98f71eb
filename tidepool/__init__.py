"""tidepool: event analytics on Spark DataFrames and Structured Streaming.

Every job is a plain function over DataFrames or table folders: clickstream
window metrics, running per-key state, late-data handling, interval and window
joins, payment reconciliation, keyed-table snapshots, key-value command replay,
and file, message-topic and JDBC connectors.
"""

__version__ = "0.1.0"
