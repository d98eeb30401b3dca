"""roadsight: traffic-camera analytics on Apache Spark.

Frames with vehicle boxes arrive as a message log. This package turns that
log into live monitor rows (counts, speeds, occupancy, congestion status),
batch reports (sliding one-minute statistics, daily summaries, position
heatmaps), a detector training set, and pipeline telemetry. Everything is
written as DataFrame -> DataFrame functions so batch and streaming jobs share
the same expressions.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value so that Python workers (pandas
    UDFs, grouped maps, stateful stream functions) run them without the package
    being installed on the executors."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
