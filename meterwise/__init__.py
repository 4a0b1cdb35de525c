"""Trip-earnings analytics on Spark.

Loads monthly taxi trip files into one typed trips table, cleans it, and
computes earnings-per-mile, cancellation, void and ranking reports per
vendor and month, with what-if repricing, data-quality reports,
approximate summaries and streaming upkeep of the reports. Every
operator is a lazy DataFrame transformation built from Spark built-ins.
"""

from meterwise.schema import TRIP_COLUMNS, TRIP_SCHEMA, VENDOR_MONTH

__all__ = ["TRIP_COLUMNS", "TRIP_SCHEMA", "VENDOR_MONTH"]
