"""feedloom: a Spark-native engine for collecting and querying blog feeds.

Feed polls, fetched article pages and the stored post table are read as
DataFrames; every step of the feed monitor (parsing RSS and Atom, detecting new
posts, extracting article text, tagging entities, counting, publishing JSON
snapshots, search records and mail messages) is a DataFrame operator that runs
in batch or under Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so that
    Arrow-batched operators run on executors where the package is not installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
