"""Bronze, silver and gold layers for an online shop's orders, written as PySpark jobs.

Every job is a function that takes `(spark, source_dir)` and returns a DataFrame. Jobs that write tables
also take `output_dir`. Each job wraps a DataFrame-to-DataFrame transform that can be reused on
other inputs.
"""

__version__ = "0.1.0"
