"""Reading trip records into the typed trips table.

Trip records come either as one Parquet file per month (the way the
monthly trip files are published) or as one delivered table whose
``file_month`` column names the monthly file each row came in. Both
paths end in the same typed frames: source columns are matched by name,
whatever their case or order, renamed, and cast to the fixed schema.
Each month is read on its own, so a column that is ``bigint`` in one
file and ``double`` in another still loads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterwise.functions.sql_text import TRIP_COLS, TRIPS_CTE
from meterwise.schema import COLUMN_TYPES, FILE_MONTH, OPTIONAL_COLUMNS, SOURCE_COLUMNS, TRIP_COLUMNS

YEAR_MONTHS = tuple(range(1, 13))


class MissingInputError(ValueError):
    """A monthly file, or a column every file must have, is absent."""


def _resolve(df: DataFrame, name: str) -> str | None:
    """Actual spelling of ``name`` in ``df``, matched without regard to case."""
    by_lower = {c.lower(): c for c in df.columns}
    return by_lower.get(name.lower())


def typed_columns(df: DataFrame, where: str) -> list[Column]:
    """The eight source columns of ``df``, renamed and cast; error naming ``where`` if one is missing."""
    out = []
    for source, target in SOURCE_COLUMNS.items():
        actual = _resolve(df, source) or _resolve(df, target)
        if actual is None:
            raise MissingInputError(f"{where}: required column {source!r} is missing")
        out.append(F.col(f"`{actual}`").cast(COLUMN_TYPES[target]).alias(target))
    return out


def trips_from_records(
    records: DataFrame, month_column: str = FILE_MONTH, extra: Iterable[str] = ()
) -> DataFrame:
    """Typed trips table from a delivered table of trip records with a file-month column.

    One row per record, repeats kept; ``month`` is the file's month, never the
    pick-up time's. Each source column named in ``extra`` (a key of
    ``OPTIONAL_COLUMNS``) follows the trips-table columns, renamed and cast.
    """
    actual = _resolve(records, month_column)
    if actual is None:
        raise MissingInputError(f"trip records: required column {month_column!r} is missing")
    cols = typed_columns(records, "trip records")
    month = F.col(f"`{actual}`").cast(COLUMN_TYPES["month"]).alias("month")
    by_name = {c: col for c, col in zip(SOURCE_COLUMNS.values(), cols, strict=True)}
    optional = []
    for source in extra:
        target, dtype = OPTIONAL_COLUMNS[source]
        found = _resolve(records, source) or _resolve(records, target)
        if found is None:
            raise MissingInputError(f"trip records: column {source!r} is missing")
        optional.append(F.col(f"`{found}`").cast(dtype).alias(target))
    return records.select(*[month if c == "month" else by_name[c] for c in TRIP_COLUMNS], *optional)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips table from a delivered Parquet table of trip records."""
    return trips_from_records(spark.read.parquet(path))


def tag_source_month(frame: DataFrame, month: int) -> DataFrame:
    """Label every row with the month of the file that carried it, whatever its pick-up time."""
    return frame.withColumn("source_month", F.lit(month).cast("int"))


def _typed_month(frame: DataFrame, month: int, where: str) -> DataFrame:
    return tag_source_month(frame.select(*typed_columns(frame, where)), month)


def scan_monthly_files(
    spark: SparkSession,
    paths: Mapping[int, str],
    months: Iterable[int] = YEAR_MONTHS,
) -> dict[int, DataFrame]:
    """One typed frame per month, read from one Parquet path per month.

    Each frame has the eight renamed source columns plus ``source_month``,
    the month of the file. A month without a path, a path that does not
    exist, or a file without a required column is an error naming it.
    """
    frames = {}
    for m in months:
        if m not in paths:
            raise MissingInputError(f"month {m}: no monthly file given")
        try:
            raw = spark.read.parquet(paths[m])
        except AnalysisException as exc:
            raise MissingInputError(f"month {m}: monthly file {paths[m]!r} cannot be read") from exc
        frames[m] = _typed_month(raw, m, f"month {m} file {paths[m]!r}")
    return frames


def monthly_paths(template: str, months: Iterable[int] = YEAR_MONTHS) -> dict[int, str]:
    """Paths of the monthly files from a template such as ``.../tripdata_2022-{month:02d}.parquet``."""
    return {m: template.format(month=m) for m in months}


def delivered_year(records: DataFrame, months: Iterable[int] = YEAR_MONTHS) -> DataFrame:
    """The year table of a delivered table whose ``file_month`` column names each row's file.

    One scan reads all months. A grouped pass over that single column checks first
    that every month was delivered; a missing one is an error naming it.
    """
    months = list(months)
    trips = trips_from_records(records).where(F.col("month").isin(months))
    present = {r.month for r in trips.select("month").distinct().collect()}
    missing = [m for m in months if m not in present]
    if missing:
        raise MissingInputError(f"monthly file missing for month(s) {missing}")
    return trips


def union_months(frames: Mapping[int, DataFrame]) -> DataFrame:
    """The year table: every row of every month, repeats kept, columns matched by name.

    Columns are matched without regard to case or order. A trips-table column
    present only in some months is NULL elsewhere. ``month`` is the file's month
    (``source_month`` when the frame has it, else the mapping's key).
    """
    parts = []
    for m, frame in frames.items():
        cols = []
        for c in TRIP_COLUMNS:
            if c == "month":
                actual = _resolve(frame, "source_month") or _resolve(frame, "month")
                cols.append((F.col(f"`{actual}`") if actual else F.lit(m)).cast("int").alias("month"))
                continue
            source = next((s for s, t in SOURCE_COLUMNS.items() if t == c), c)
            actual = _resolve(frame, c) or _resolve(frame, source)
            value = F.col(f"`{actual}`") if actual else F.lit(None)
            cols.append(value.cast(COLUMN_TYPES[c]).alias(c))
        parts.append(frame.select(*cols))
    if not parts:
        raise MissingInputError("no monthly frames to combine")
    year = parts[0]
    for p in parts[1:]:
        year = year.unionByName(p)
    return year


def register_period_views(spark: SparkSession, trips: DataFrame, prefix: str = "trips") -> dict[str, int | None]:
    """Expose the year and each month to SQL as temporary views.

    Views are ``{prefix}_year`` and ``{prefix}_01`` .. ``{prefix}_12``; a month
    view is a filter on ``month`` over the year view, so a query on it scans only
    that month's data. Returns view name -> month (None for the year).
    """
    trips.createOrReplaceTempView(f"{prefix}_year")
    views: dict[str, int | None] = {f"{prefix}_year": None}
    for m in YEAR_MONTHS:
        name = f"{prefix}_{m:02d}"
        spark.table(f"{prefix}_year").where(F.col("month") == m).createOrReplaceTempView(name)
        views[name] = m
    return views


def period_row_counts(spark: SparkSession, trips: DataFrame, prefix: str = "trips") -> DataFrame:
    """Register the period views and report their sizes: months 1..12 (0 if empty) and the year (month NULL).

    The thirteen counts come from one rollup over the year view, so the trips are read once.
    """
    register_period_views(spark, trips, prefix)
    counts = spark.sql(
        f"SELECT month, grouping(month) = 1 AS is_year, count(*) AS rows FROM {prefix}_year GROUP BY ROLLUP(month)"
    )
    periods = spark.range(0, 13).select(
        F.when(F.col("id") > 0, F.col("id")).cast("int").alias("month"), (F.col("id") == 0).alias("is_year")
    )
    p, c = periods.alias("p"), counts.alias("c")
    joined = p.join(
        c, F.col("p.month").eqNullSafe(F.col("c.month")) & (F.col("p.is_year") == F.col("c.is_year")), "left"
    )
    return joined.select(F.col("p.month").alias("month"), F.coalesce(F.col("c.rows"), F.lit(0)).cast("long").alias("rows"))


# Plain-SQL statements of the same results over the delivered trip table.
_TRIP_SELECT = f"{TRIP_COLS}, total_amount"
UNION_MONTHS_SQL = f"WITH {TRIPS_CTE} SELECT {_TRIP_SELECT} FROM trips"
LOAD_MONTHLY_TRIP_FILES_SQL = UNION_MONTHS_SQL
SCAN_MONTHLY_FILES_SQL = (
    f"WITH {TRIPS_CTE} SELECT vendor_id, pickup_ts, dropoff_ts, trip_distance, pu_location_id, do_location_id, "
    "payment_type, total_amount, month AS source_month FROM trips"
)
PERIOD_ROW_COUNTS_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(m.range AS INTEGER) AS month, COUNT(t.month) AS rows
FROM range(1, 13) m LEFT JOIN trips t ON t.month = m.range GROUP BY m.range
UNION ALL
SELECT CAST(NULL AS INTEGER) AS month, COUNT(*) AS rows FROM trips"""
