"""Cleaning a raw connection log into a typed table.

Every step is a narrow projection, so the whole job plans as one scan and one
project with no shuffle; Catalyst collapses the chain below into a single
``Project`` node.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conntrail.functions.numbers import read_decimal
from conntrail.functions.time import epoch_seconds, epoch_to_timestamp, time_bucket
from conntrail.schema import DEFAULT_LAYOUT, TIME_BUCKETS, LogLayout


def _q(name: str) -> str:
    """Quote a column name so dotted raw names are not read as struct fields."""
    return f"`{name}`"


def normalise_names(df: DataFrame) -> DataFrame:
    """Header names as column names: '.' and '-' become '_' (``id.orig_h``
    becomes ``id_orig_h``, ``detailed-label`` becomes ``detailed_label``)."""
    renames = {c: c.replace(".", "_").replace("-", "_") for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k != v})


def rename_endpoints(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Give the endpoint columns plain names; other columns keep name and order."""
    mapping = DEFAULT_LAYOUT.renames if mapping is None else mapping
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def select_columns(
    df: DataFrame,
    names: Iterable[str] | None = None,
    *,
    positions: slice | None = None,
    exclude: Iterable[str] = (),
    exclude_types: tuple[type, ...] = (),
) -> DataFrame:
    """Pick columns by name, by position (a slice of the column list), by an
    exclusion list or by type (for example every column but timestamps)."""
    cols = list(names) if names is not None else list(df.columns)
    if positions is not None:
        cols = cols[positions]
    skip = set(exclude)
    types = {f.name: f.dataType for f in df.schema.fields}
    kept = [c for c in cols if c not in skip and not isinstance(types[c], exclude_types)]
    return df.select([F.col(_q(c)) for c in kept])


def drop_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop the listed columns; names that are absent are ignored."""
    columns = DEFAULT_LAYOUT.static_columns if columns is None else columns
    return df.drop(*[c for c in columns if c in df.columns])


def null_marker(df: DataFrame, marker: str = DEFAULT_LAYOUT.missing_marker) -> DataFrame:
    """A text cell equal to ``marker`` becomes NULL in every text column."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select([
        (F.when(F.col(_q(c)) != marker, F.col(_q(c))) if c in text else F.col(_q(c))).alias(c)
        for c in df.columns
    ])


def cast_measures(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Read the measures as double; text that is not a decimal number becomes NULL."""
    columns = DEFAULT_LAYOUT.measures if columns is None else tuple(columns)
    return df.withColumns({c: read_decimal(F.col(_q(c))) for c in columns if c in df.columns})


def fill_categorical(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    token: str = DEFAULT_LAYOUT.missing_token,
    marker: str | None = DEFAULT_LAYOUT.missing_marker,
) -> DataFrame:
    """NULL (and, if given, the missing marker) becomes ``token``."""
    columns = DEFAULT_LAYOUT.fill_categories if columns is None else tuple(columns)

    def fill(c: str):
        col = F.col(_q(c))
        if marker is not None:
            col = F.when(col != marker, col)
        return F.coalesce(col, F.lit(token))

    return df.withColumns({c: fill(c) for c in columns if c in df.columns})


def fill_numeric(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    sentinel: float = DEFAULT_LAYOUT.sentinel,
) -> DataFrame:
    """NULL and NaN become ``sentinel``; infinities are kept."""
    columns = DEFAULT_LAYOUT.measures if columns is None else tuple(columns)
    return df.withColumns({
        c: F.when(F.col(_q(c)).isNull() | F.isnan(F.col(_q(c))), F.lit(sentinel)).otherwise(F.col(_q(c)))
        for c in columns if c in df.columns
    })


def add_event_time(
    df: DataFrame, source: str = DEFAULT_LAYOUT.time_column, target: str = DEFAULT_LAYOUT.event_time
) -> DataFrame:
    """Append the start time as a timestamp read from epoch-seconds text."""
    return df.withColumn(target, epoch_to_timestamp(F.col(_q(source))))


def time_buckets(df: DataFrame, column: str = DEFAULT_LAYOUT.event_time) -> DataFrame:
    """Append day, hour, minute and second, each the time truncated to that unit."""
    return df.withColumns({unit: time_bucket(unit, F.col(column)) for unit in TIME_BUCKETS})


def add_epoch_second(df: DataFrame, column: str = DEFAULT_LAYOUT.event_time, target: str = "epoch_second") -> DataFrame:
    """Append whole epoch seconds of a timestamp column."""
    return df.withColumn(target, epoch_seconds(F.col(column)))


def clean_connections(df: DataFrame, layout: LogLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The whole cleaning job on a raw log read as text. Keeps every row.

    Adds the event time and its buckets, gives endpoints plain names, drops
    the placeholder columns, turns the missing marker into NULL, reads the
    measures as numbers and fills missing categories and measures. Columns
    the layout does not know pass through as text.
    """
    out = (
        df.transform(normalise_names)
        .transform(add_event_time, layout.time_column, layout.event_time)
        .transform(rename_endpoints, layout.renames)
        .transform(time_buckets, layout.event_time)
        .transform(drop_columns, layout.static_columns)
        .transform(null_marker, layout.missing_marker)
        .transform(cast_measures, layout.measures)
        .transform(fill_categorical, layout.fill_categories, layout.missing_token, None)
        .transform(fill_numeric, layout.measures, layout.sentinel)
    )
    known = layout.cleaned_columns()
    extra = [c for c in out.columns if c not in known]
    tail = [layout.event_time, *TIME_BUCKETS]
    head = [c for c in known if c not in tail and c in out.columns]
    return out.select([F.col(_q(c)) for c in head + extra + tail])
