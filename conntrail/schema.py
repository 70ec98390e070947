"""Column roles of a connection log.

The operators take these roles as parameters so they work on any keyed event
table; the defaults describe a labelled connection log as a network capture
tool writes it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 23 raw columns of a labelled connection log, in header order, with the
# header's '.' and '-' written '_'.
RAW_COLUMNS: tuple[str, ...] = (
    "ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p", "proto",
    "service", "duration", "orig_bytes", "resp_bytes", "conn_state",
    "local_orig", "local_resp", "missed_bytes", "history", "orig_pkts",
    "orig_ip_bytes", "resp_pkts", "resp_ip_bytes", "tunnel_parents", "label",
    "detailed_label",
)

# Plain names for the four endpoint columns.
ENDPOINT_RENAMES: dict[str, str] = {
    "id_orig_h": "source_ip",
    "id_orig_p": "source_port",
    "id_resp_h": "destination_ip",
    "id_resp_p": "destination_port",
}

# Columns the capture tool always fills with one placeholder value.
STATIC_COLUMNS: tuple[str, ...] = ("local_orig", "local_resp", "missed_bytes", "tunnel_parents")

# Traffic measures, read as double.
MEASURE_COLUMNS: tuple[str, ...] = (
    "duration", "orig_bytes", "resp_bytes", "orig_pkts", "orig_ip_bytes",
    "resp_pkts", "resp_ip_bytes",
)

# Categories whose missing values become a token.
CATEGORY_FILL_COLUMNS: tuple[str, ...] = ("proto", "service", "conn_state", "label")

# Categories the classifier reads.
MODEL_CATEGORIES: tuple[str, ...] = ("proto", "service", "conn_state")

# Time buckets derived from the start time, finest last.
TIME_BUCKETS: tuple[str, ...] = ("day", "hour", "minute", "second")

MISSING_MARKER = "-"
MISSING_TOKEN = "missing"
NUMERIC_SENTINEL = -999999.0
POSITIVE_LABEL = "Benign"
HOLDOUT_PREFIX = "10"


@dataclass(frozen=True)
class LogLayout:
    """Names and roles of a connection log's columns."""

    raw_columns: tuple[str, ...] = RAW_COLUMNS
    renames: dict[str, str] = field(default_factory=lambda: dict(ENDPOINT_RENAMES))
    static_columns: tuple[str, ...] = STATIC_COLUMNS
    measures: tuple[str, ...] = MEASURE_COLUMNS
    fill_categories: tuple[str, ...] = CATEGORY_FILL_COLUMNS
    time_column: str = "ts"
    event_time: str = "dt"
    missing_marker: str = MISSING_MARKER
    missing_token: str = MISSING_TOKEN
    sentinel: float = NUMERIC_SENTINEL

    def cleaned_columns(self) -> list[str]:
        """Column order of the cleaned table."""
        kept = [self.renames.get(c, c) for c in self.raw_columns if c not in self.static_columns]
        return kept + [self.event_time, *TIME_BUCKETS]


DEFAULT_LAYOUT = LogLayout()
