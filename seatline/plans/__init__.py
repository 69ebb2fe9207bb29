"""Jobs: each reads the tables it needs from a folder and returns its result DataFrame.

Every job takes ``(spark, location)``, where ``location`` is the folder that
holds the input tables (``<location>/<table>.parquet``). Jobs that persist
tables write them to a fresh run folder below the session's output root and
return the result read back from what they wrote.
"""
