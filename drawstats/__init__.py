"""drawstats: analytics for daily number-draw results on Apache Spark.

Extracts draws from saved result pages, ingests them from files or JSON
message streams into a typed history, and reports the latest results, how
often each two- and three-digit ending of the special prize comes up, the
most and least frequent endings and the odd/even split, for one series or
many.  Every job is a DataFrame plan, in batch or Structured Streaming.
"""

__version__ = "0.1.0"
