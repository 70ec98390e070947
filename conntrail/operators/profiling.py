"""Profiles of a connection table: cardinalities, missing cells, value
frequencies and traffic over time.

Per-column reports unpivot the columns into (column_name, value) pairs and
aggregate once, so a table is scanned once however many columns it has and
map-side partial aggregation collapses frequent values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conntrail.functions.numbers import is_nan_text
from conntrail.operators.ranking import global_position
from conntrail.schema import MISSING_MARKER, POSITIVE_LABEL


def _q(name: str) -> str:
    return f"`{name}`"


def _columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return list(df.columns) if columns is None else list(columns)


def long_form(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, column): column_name and value as text."""
    cols = _columns(df, columns)
    text = df.select([F.col(_q(c)).cast("string").alias(c) for c in cols])
    return text.unpivot([], cols, "column_name", "value")


def _comparable(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns in a form whose text differs exactly where the values do:
    times as microseconds, whatever the session time zone, and one zero."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def form(name: str) -> Column:
        value = F.col(_q(name))
        if isinstance(types[name], T.TimestampType):
            value = F.unix_micros(value)
        elif isinstance(types[name], (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)
        return value.alias(name)

    return df.select([form(c) for c in columns])


def time_range(df: DataFrame, column: str = "dt") -> DataFrame:
    """Earliest and latest event time; NULL times are ignored."""
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values per column."""
    cols = _columns(df, columns)
    pairs = long_form(_comparable(df, cols), cols).where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, lg_entries: int = 12) -> DataFrame:
    """Theta-sketch estimate of distinct non-NULL values per column.

    A sketch of 2 ** lg_entries hashes is exact up to that many values and off by
    about 2 ** (-lg_entries / 2) beyond. Values are unpivoted and each column
    keeps one sketch of fixed size, merged from partial ones, so the table is
    read once and no value is shuffled.
    """
    cols = _columns(df, columns)
    # Sketches skip empty text, so every value gets a prefix; NULL stays NULL.
    value = F.concat(F.lit("="), "value")
    estimates = long_form(_comparable(df, cols), cols).groupBy("column_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries)).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(estimates, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct")
    )


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns whose non-NULL cells hold exactly one value: column_name, value.

    ``min == max`` over non-NULL cells needs no distinct shuffle; all-NULL
    columns are left out.
    """
    cols = _columns(df, columns)
    text = df.select([F.col(_q(c)).cast("string").alias(c) for c in cols])
    stats = text.agg(*[
        F.struct(F.min(_q(c)).alias("lo"), F.max(_q(c)).alias("hi")).alias(c) for c in cols
    ])
    long = stats.unpivot([], cols, "column_name", "s")
    return long.where(F.col("s.lo") == F.col("s.hi")).select(
        "column_name", F.col("s.lo").alias("value")
    )


def prune_constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the columns ``constant_columns`` finds; rows are untouched.

    Only the column names (at most one per column) reach the Spark driver.
    """
    names = [r["column_name"] for r in constant_columns(df, columns).collect()]
    return df.drop(*names)


def missing_condition(column: Column, data_type: T.DataType, marker: str = MISSING_MARKER) -> Column:
    """True for a missing cell: NULL, the marker, or NaN written or stored."""
    if isinstance(data_type, T.StringType):
        return column.isNull() | (column == marker) | is_nan_text(column)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing cells per column (NULL, the marker, or NaN)."""
    cols = _columns(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*[
        F.count_if(F.coalesce(missing_condition(F.col(_q(c)), types[c]), F.lit(False))).alias(c)
        for c in cols
    ])
    return row.unpivot([], cols, "column_name", "missing_count").select(
        "column_name", F.col("missing_count").cast("long")
    )


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL values, missing cells and constancy of every column."""
    cols = _columns(df, columns)
    distinct = distinct_counts(df, cols)
    missing = missing_counts(df, cols)
    return distinct.join(missing, "column_name").select(
        "column_name", "distinct_count", "missing_count",
        (F.col("distinct_count") == 1).alias("is_constant"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    return df.select(column).distinct()


def count_where(df: DataFrame, predicate: Column, name: str = "rows") -> DataFrame:
    """One row: the number of rows meeting ``predicate``."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).cast("long").alias(name))


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per value; NULL is its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def value_shares(df: DataFrame, columns: Sequence[str], digits: int = 4) -> DataFrame:
    """Per column and value: count and share of all rows, rounded half up."""
    counts = long_form(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    # A one-row table: its size is fixed, so broadcasting it is safe.
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "column_name", "value", "count",
        F.round(F.col("count") / F.col("__total"), digits).alias("percent"),
    )


def traffic_over_time(
    df: DataFrame, grains: Sequence[str] = ("day", "hour", "minute"), label: str = "label",
    id_column: str = "uid",
) -> DataFrame:
    """Rows with a non-NULL id per time bucket and label, for every grain, in one scan."""
    buckets = F.array(*[
        F.struct(F.lit(g).alias("grain"), F.col(g).alias("bucket")) for g in grains
    ])
    exploded = df.select(F.inline(buckets), F.col(label).alias("label"), F.col(id_column).alias("__id"))
    return exploded.groupBy("grain", "bucket", "label").agg(F.count("__id").alias("counts"))


def label_by_category(
    df: DataFrame, category: str = "conn_state", label: str = "label", wide: bool = False
) -> DataFrame:
    """Rows per (category, label) pair present.

    With ``wide`` there is one row per category and one column per label
    value, 0 where a pair has no rows; the label values (a handful) are found
    first, so the pivot does not scan for them again.
    """
    long = df.groupBy(category, label).agg(F.count(F.lit(1)).alias("connections"))
    if not wide:
        return long
    values = sorted(r[0] for r in long.select(label).distinct().where(F.col(label).isNotNull()).collect())
    return long.groupBy(category).pivot(label, values).agg(F.sum("connections")).fillna(0)


def sort_by_time(df: DataFrame, bucket: str = "bucket", label: str = "label") -> DataFrame:
    """A time report ordered by bucket, then label (a range-partitioned sort)."""
    return df.orderBy(F.col(bucket).asc_nulls_first(), F.col(label).asc_nulls_first())


def sort_by_frequency(df: DataFrame, value: str, count: str = "count") -> DataFrame:
    """A frequency report, most frequent first; equal counts by value."""
    return df.orderBy(F.col(count).desc(), F.col(value).asc_nulls_last())


def share_by_bucket(
    df: DataFrame, bucket: str = "hour", label: str = "label", positive: str = POSITIVE_LABEL,
    digits: int = 4,
) -> DataFrame:
    """Per non-NULL bucket: rows, positive rows and their share."""
    return (
        df.where(F.col(bucket).isNotNull())
        .groupBy(bucket)
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.count_if(F.col(label) == positive).cast("long").alias("benign"),
        )
        .withColumn("benign_share", F.round(F.col("benign") / F.col("connections"), digits))
    )


def frequency_rank(df: DataFrame, column: str, name: str = "connections") -> DataFrame:
    """Values by how many rows they have: 1 for the most, ties by value
    ascending with NULL last, ranks without gaps."""
    counts = value_counts(df, column, name)
    return global_position(
        counts, [F.col(name).desc(), F.col(column).asc_nulls_last()], "rank"
    ).select(column, name, "rank")


def first_rows(df: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their position; each task keeps
    only its own first ``n`` before they are merged."""
    top = df.select(*columns).orderBy(*order).limit(n)
    # At most n rows remain, so one ordered partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *columns)


def repeated_keys(df: DataFrame, key: str, label: str) -> DataFrame:
    """Keys with more than one row: rows, exact copies among them and
    distinct labels. Identical rows collapse in a map-side aggregate first."""
    distinct = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct.groupBy(key).agg(
        F.sum("__n").alias("rows"),
        (F.sum("__n") - F.count(F.lit(1))).alias("copies"),
        F.count_distinct(label).alias("labels"),
    )
    return per_key.where(F.col("rows") > 1).select(key, "rows", "copies", F.col("labels").cast("long"))
