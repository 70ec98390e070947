"""Trailing time-window features per key.

Frame rule: for a row at whole second ``t`` and a window of ``m``
minutes, the frame holds the rows with the same key whose second lies in
``[t - 60m, t - 1]``. The row itself and every row of the same second are left
out. Rows with a NULL time form, per key, one frame that holds all of them,
themselves included. NULL keys form one group. An empty frame gives count 0
and a NULL sum or mean.

Two strategies compute the same values:

``per_second`` (default)
    Rows are first aggregated to one row per (key, second) with a map-side
    partial aggregate, so a host that makes thousands of connections a second
    costs one row per second; each key has such a table, which all its features
    share. The trailing frames run over that table in partitions of
    (key, time chunk); each chunk also receives the last
    ``max window`` seconds of the chunk before it as context rows, so no
    partition grows with a key's total history and a hot key is spread over
    many tasks. The per-second results are joined back to the rows with
    null-safe equality; AQE can split a skewed join partition, which it cannot
    do for a window partition.

``window``
    Spark's range frame over the raw rows, one partition per key. Simple, but a
    hot key runs in one task; kept for comparison and small inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conntrail.functions.time import epoch_seconds

OPERATIONS = ("count", "sum", "avg")


@dataclass(frozen=True)
class RollingFeature:
    """One trailing aggregate: ``operation`` of ``column`` over the frame of
    rows sharing ``key`` (the column itself when not given)."""

    name: str
    column: str
    operation: str = "count"
    minutes: int = 1
    key: str | None = None
    ignore_value: float | None = None

    def __post_init__(self) -> None:
        if self.operation not in OPERATIONS:
            raise ValueError(f"unknown operation {self.operation!r}; use count, sum or avg")
        if self.minutes < 1:
            raise ValueError("window length must be at least one minute")

    @property
    def partition_key(self) -> str:
        return self.key if self.key is not None else self.column

    @property
    def span_seconds(self) -> int:
        return 60 * self.minutes


def _pair(name: str, column: str, operation: str, key: str | None) -> list[RollingFeature]:
    return [
        RollingFeature(f"{name}_last_min", column, operation, 1, key),
        RollingFeature(f"{name}_last_30_min", column, operation, 30, key),
    ]


# Connections per source in the previous minute and 30 minutes.
SOURCE_ACTIVITY = _pair("source_ip_count", "source_ip", "count", "source_ip")
DESTINATION_IP_ACTIVITY = _pair("dest_ip_count", "destination_ip", "count", "destination_ip")
DESTINATION_PORT_ACTIVITY = _pair("dest_port_count", "destination_port", "count", "destination_port")
SOURCE_AVG_BYTES = _pair("source_ip_avg_bytes", "orig_ip_bytes", "avg", "source_ip")
SOURCE_AVG_PACKETS = _pair("source_ip_avg_pkts", "orig_pkts", "avg", "source_ip")
SOURCE_SUM_BYTES = _pair("source_ip_sum_bytes", "orig_ip_bytes", "sum", "source_ip")

# All ten activity features, each keyed as its name says.
DEFAULT_FEATURES = (
    SOURCE_ACTIVITY + DESTINATION_IP_ACTIVITY + DESTINATION_PORT_ACTIVITY
    + SOURCE_AVG_BYTES + SOURCE_AVG_PACKETS
)

# An older keying of eight of these columns, kept so earlier feature tables
# can be reproduced and compared: the byte mean keyed by the byte value
# itself, and the two destination counts crossed between address and port.
AS_WRITTEN_FEATURES = [
    RollingFeature("source_ip_avg_bytes_last_min", "orig_ip_bytes", "avg", 1),
    RollingFeature("source_ip_avg_bytes_last_30_min", "orig_ip_bytes", "avg", 30),
    RollingFeature("dest_ip_count_last_min", "destination_ip", "count", 1),
    RollingFeature("dest_ip_count_last_30_min", "destination_port", "count", 30),
    RollingFeature("dest_port_count_last_min", "destination_ip", "count", 1),
    RollingFeature("dest_port_count_last_30_min", "destination_port", "count", 30),
    RollingFeature("source_ip_avg_pkts_last_min", "orig_pkts", "avg", 1, "source_ip"),
    RollingFeature("source_ip_avg_pkts_last_30_min", "orig_pkts", "avg", 30, "source_ip"),
]


def _value(feature: RollingFeature) -> Column:
    col = F.col(feature.column)
    if feature.ignore_value is not None:
        col = F.when(col != F.lit(feature.ignore_value), col)
    return col


def trailing_window(key: str, seconds: Column | str, minutes: int) -> Window:
    """The frame ``[t - 60m, t - 1]`` of rows sharing ``key``."""
    return Window.partitionBy(key).orderBy(seconds).rangeBetween(-60 * minutes, -1)


def _window_strategy(df: DataFrame, features: Sequence[RollingFeature], time_col: str) -> DataFrame:
    sec = "__sec"
    out = df.withColumn(sec, epoch_seconds(F.col(time_col)))
    exprs = {}
    for f in features:
        w = trailing_window(f.partition_key, sec, f.minutes)
        value = _value(f)
        if f.operation == "count":
            exprs[f.name] = F.count(value).over(w)
        elif f.operation == "sum":
            exprs[f.name] = F.sum(value).over(w)
        else:
            exprs[f.name] = F.avg(value).over(w)
    return out.withColumns(exprs).drop(sec)


def _chunk_seconds(span: int) -> int:
    return max(3600, 4 * span)


def _grouped_table(
    df: DataFrame, groups: Sequence[tuple[str, Sequence[RollingFeature]]], time_col: str
) -> DataFrame:
    """Per (key group, key, second) trailing values of every feature.

    Each row is unpivoted into one entry per key group, so one scan, one
    partial aggregate and one window sort serve all keys. The key is a struct
    holding only the group's own key column (typed as in ``df``), so NULL
    keys stay one group and keys of any type keep their equality.
    """
    keys = [k for k, _ in groups]
    types = {f.name: f.dataType for f in df.schema.fields}
    features = [f for _, group in groups for f in group]
    entries = []
    for index, (_, group) in enumerate(groups):
        own = {f.name for f in group}
        key = F.struct(*[
            (F.col(k) if j == index else F.lit(None).cast(types[k])).alias(f"k{j}") for j, k in enumerate(keys)
        ])
        values = []
        for f in features:
            if f.name not in own:
                value = F.lit(None).cast("double")
            elif f.operation == "count":
                value = F.when(_value(f).isNotNull(), F.lit(1.0))
            else:
                value = _value(f).cast("double")
            values.append(value.alias(f"__v_{f.name}"))
        entries.append(F.struct(F.lit(index).alias("__g"), key.alias("__k"), *values))
    needed = list(dict.fromkeys([*keys, *[f.column for f in features]]))
    timed = df.select(epoch_seconds(F.col(time_col)).alias("__t"), *[F.col(f"`{c}`") for c in needed])
    base = timed.select("__t", F.inline(F.array(*entries)))

    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in features:
        v = f"__v_{f.name}"
        aggs.append(F.count(v).alias(f"__n_{f.name}"))
        if f.operation != "count":
            aggs.append(F.sum(v).alias(f"__s_{f.name}"))
    per_second = base.groupBy("__g", "__k", "__t").agg(*aggs)

    span = max(f.span_seconds for f in features)
    chunk_len = _chunk_seconds(span)
    chunk = F.floor(F.col("__t") / chunk_len)
    parts = F.when(
        F.pmod(F.col("__t"), F.lit(chunk_len)) >= chunk_len - span, F.array(chunk, chunk + 1)
    ).otherwise(F.array(chunk))
    spread = per_second.withColumn("__own", chunk).withColumn("__part", F.explode(parts))

    outputs = {}
    for f in features:
        w = Window.partitionBy("__g", "__k", "__part").orderBy("__t").rangeBetween(-f.span_seconds, -1)
        n_own, n_frame = F.col(f"__n_{f.name}"), F.sum(f"__n_{f.name}").over(w)
        if f.operation == "count":
            own, frame = n_own, F.coalesce(n_frame, F.lit(0)).cast("long")
        else:
            s_own, s_frame = F.col(f"__s_{f.name}"), F.sum(f"__s_{f.name}").over(w)
            if f.operation == "sum":
                own = F.when(n_own > 0, s_own)
                frame = F.when(n_frame > 0, s_frame)
            else:
                own = F.when(n_own > 0, s_own / n_own)
                frame = F.when(n_frame > 0, s_frame / n_frame)
        outputs[f.name] = F.when(F.col("__t").isNull(), own).otherwise(frame)
    return (
        spread.withColumns(outputs)
        .where(F.col("__part").eqNullSafe(F.col("__own")))
        .select("__g", "__k", "__t", "__rows", *[F.col(f.name) for f in features])
    )


def _group_slice(table: DataFrame, index: int, features: Sequence[RollingFeature]) -> DataFrame:
    """One key group's rows of the grouped table: (__k, __t, __rows, its features)."""
    return table.where(F.col("__g") == index).select(
        F.col(f"__k.k{index}").alias("__k"), "__t", "__rows", *[F.col(f.name) for f in features]
    )


def per_second_features(
    df: DataFrame, key: str, features: Sequence[RollingFeature], time_col: str = "dt"
) -> DataFrame:
    """One row per (key, second): ``key``, ``second`` (epoch seconds, NULL for
    rows without a time), ``rows`` and the trailing features, which every row
    of that key and second shares. Reports that need one value per key read
    this table instead of the full rows."""
    if any(f.partition_key != key for f in features):
        raise ValueError("all features must share the key")
    table = _group_slice(_grouped_table(df, [(key, list(features))], time_col), 0, features)
    return table.select(
        F.col("__k").alias(key), F.col("__t").alias("second"), F.col("__rows").alias("rows"),
        *[f.name for f in features],
    )


def _per_second_strategy(df: DataFrame, features: Sequence[RollingFeature], time_col: str) -> DataFrame:
    by_key: dict[str, list[RollingFeature]] = {}
    for f in features:
        by_key.setdefault(f.partition_key, []).append(f)
    groups = list(by_key.items())
    sec = "__sec"
    base = df.withColumn(sec, epoch_seconds(F.col(time_col)))
    out = base
    for key, group in groups:
        # Each key has its own per-second table, so no row is read for another key.
        part = _group_slice(_grouped_table(base, [(key, group)], time_col), 0, group).withColumnsRenamed({"__k": "__jk", "__t": "__jt"})
        if len(groups) > 1:
            # Hashing the narrow table spares sorting, and spilling, the wide rows once for each key.
            part = part.hint("shuffle_hash")
        out = out.join(
            part,
            F.col(key).eqNullSafe(F.col("__jk")) & F.col(sec).eqNullSafe(F.col("__jt")),
            "left",
        ).drop("__jk", "__jt", "__rows")
    ordered = [c for c in df.columns] + [f.name for f in features]
    return out.select([F.col(f"`{c}`") for c in ordered])


def add_rolling_features(
    df: DataFrame,
    features: Sequence[RollingFeature] = DEFAULT_FEATURES,
    time_col: str = "dt",
    strategy: str = "per_second",
) -> DataFrame:
    """Append each feature as a column; one output row per input row."""
    features = list(features)
    names = [f.name for f in features]
    if len(set(names)) != len(names):
        raise ValueError("feature names must be unique")
    if strategy == "window":
        return _window_strategy(df, features, time_col)
    if strategy == "per_second":
        return _per_second_strategy(df, features, time_col)
    raise ValueError(f"unknown strategy {strategy!r}")


def source_activity(df: DataFrame, strategy: str = "per_second") -> DataFrame:
    """Connections per source in the previous minute and 30 minutes."""
    return add_rolling_features(df, SOURCE_ACTIVITY, strategy=strategy)


def filter_bursts(df: DataFrame, column: str = "source_ip_count_last_min", threshold: int = 1000) -> DataFrame:
    """Rows whose trailing count is strictly above ``threshold``."""
    return df.where(F.col(column) > threshold)
