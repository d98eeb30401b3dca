"""DataFrame -> DataFrame operators. Each takes and returns DataFrames and
leaves scheduling to Spark: no collects, no driver-side loops over fact rows."""
