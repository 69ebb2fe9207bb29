"""seatline: seat inventory, booking and notification-delivery jobs on Spark.

Everything here is a plain function from DataFrames to DataFrames (``operators``),
a typed reader or writer (``sources``), a reusable column expression
(``functions``), a job that reads a folder of tables and writes its results
(``plans``), or a Structured Streaming job (``streaming``).
"""

__version__ = "0.1.0"
