"""eventide: keyed, stateful and event-time analytics on Spark.

The library turns raw feeds (order lines, rule lines, log lines, timed
readings, keyed measurements and a message topic) into typed tables and
answers per-key running questions over them: running totals, prior counts,
pair averages, value histories, totals that expire, rewards driven by rules
that change over time, substring routing, tumbling event-time windows with
late-data handling, and ingestion jobs that resume from a checkpoint.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions.  Order-sensitive operators take an explicit order column
(``seq``), because a DataFrame has no order of its own.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value, so that Python
    workers (``mapInPandas`` folds, stateful stream processors) run them
    even where the package is not installed on the executors."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
