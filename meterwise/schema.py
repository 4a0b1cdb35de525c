"""Column names and types of the trips table and its lookups.

A trip record arrives with the spelling of the monthly trip files
(``VendorID``, ``tpep_pickup_datetime`` ...). Every job works on the
*trips table*: nine typed columns under stable snake-case names, with
``month`` taken from the file that carried the row.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source spelling -> trips-table name, for the eight columns the reports use.
SOURCE_COLUMNS: dict[str, str] = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "trip_distance": "trip_distance",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "payment_type": "payment_type",
    "total_amount": "total_amount",
}

COLUMN_TYPES: dict[str, T.DataType] = {
    "vendor_id": T.LongType(),
    "month": T.IntegerType(),
    "pickup_ts": T.TimestampNTZType(),
    "dropoff_ts": T.TimestampNTZType(),
    "trip_distance": T.DoubleType(),
    "pu_location_id": T.LongType(),
    "do_location_id": T.LongType(),
    "payment_type": T.LongType(),
    "total_amount": T.DoubleType(),
}

# Column order of the trips table.
TRIP_COLUMNS: list[str] = [
    "vendor_id",
    "month",
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "total_amount",
]

TRIP_SCHEMA = T.StructType([T.StructField(c, COLUMN_TYPES[c], c != "month") for c in TRIP_COLUMNS])

# Source columns a report may carry beside the trips table: source spelling -> (name, type).
# The rate code is a double in the trip files and is kept as one, so no stored value is altered.
OPTIONAL_COLUMNS: dict[str, tuple[str, T.DataType]] = {
    "RatecodeID": ("rate_code", T.DoubleType()),
    "fare_amount": ("fare_amount", T.DoubleType()),
    "trip_id": ("trip_id", T.LongType()),
    "delivery": ("delivery", T.IntegerType()),
    "withdrawn": ("withdrawn", T.BooleanType()),
    "source_file": ("source_file", T.StringType()),
}

# Group key of the vendor-month reports.
VENDOR_MONTH = ["vendor_id", "month"]

# Column of a delivered trip table that names the monthly file of each row.
FILE_MONTH = "file_month"

# Payment codes with a meaning in the reports (1 credit card, 3 no charge, 6 voided trip);
# codes 1 to 6 are the valid ones.
CARD = 1
NO_CHARGE = 3
VOIDED = 6
VALID_PAYMENT_RANGE = (1, 6)

# Fare components that make up total_amount in the trip files.
FARE_COMPONENTS: list[str] = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]

# The year the monthly files cover.
TRIP_YEAR = 2022
