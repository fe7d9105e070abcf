"""chainyard: supply-chain data preparation and validation on Apache Spark.

The library turns two wide operational feeds (an augmented feed with one row
per operational event and a purchase-order feed) into seven entity extracts,
loads them into a constrained seven-table warehouse with repeatable
deduplication, key and value rules and cascading refreshes, and runs
analytics, approximate, streaming and forecasting jobs over the same data.

Everything is a DataFrame plan; actions happen only in sinks, loaders and
validation steps.
"""

__version__ = "0.1.0"
