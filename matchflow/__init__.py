"""matchflow: load one-day cricket match documents into ball-by-ball tables with Spark.

Landed JSON match files (or zip archives of them) are validated, flattened into one row per
delivery with the match context, written to tables, and analysed - all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
