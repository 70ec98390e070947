"""Expected results stated as SQL (DuckDB dialect), one file per job.

Each ``<name>.sql`` beside the job modules is one query over the raw tables,
registered as views under their own names. A query may use
``{cleaned:<table>}`` for the cleaned rows of a capture (``{cleaned_lines:...}``
keeps file_name and line_no), ``{measure:<col>}``
for a measure read the way the cleaning job reads it, and ``@<name>`` for
the rows of another query. The test suite runs
these in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

# A measure: trimmed text that reads as a decimal number or as inf/infinity/nan
# takes that value; NULL and NaN become -999999.
MEASURE_TEMPLATE = (
    "(CASE WHEN {v} IS NULL OR isnan({v}) THEN -999999.0 ELSE {v} END)"
)
READ_TEMPLATE = (
    "(CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "OR regexp_full_match(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '[+-]?(inf|infinity|nan)') "
    "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"
)


def read_measure(column: str) -> str:
    """SQL reading a text column as the cleaning job reads a measure (no fill)."""
    return READ_TEMPLATE.format(c=f"nullif({column}, '-')")


def measure(column: str) -> str:
    """SQL reading a text column as a filled measure."""
    return MEASURE_TEMPLATE.format(v=read_measure(column))


def _expand(text: str) -> str:
    text = re.sub(r"@(\w+)", lambda m: _body(m.group(1)), text)
    text = re.sub(r"\{measure:(\w+)\}", lambda m: measure(m.group(1)), text)
    text = re.sub(r"\{read:(\w+)\}", lambda m: read_measure(m.group(1)), text)
    text = re.sub(r"\{cleaned_lines:(\w+)\}", lambda m: "(" + cleaned(m.group(1), LINE_KEYS) + ")", text)
    return re.sub(r"\{cleaned:(\w+)\}", lambda m: "(" + cleaned(m.group(1)) + ")", text)


LINE_KEYS = ("file_name", "line_no")


def cleaned(table: str, keys: tuple[str, ...] = ()) -> str:
    """SQL for the cleaned rows of ``table``, carrying ``keys`` through."""
    body = (HERE / "cleaned_log.sql").read_text().replace("{table}", table)
    if keys:
        lead = ", ".join(keys) + ", "
        body = body.replace("SELECT\n    ts,", "SELECT\n    " + lead + "ts,", 1)
        body = body.replace("SELECT\n        nullif(ts", "SELECT\n        " + lead + "nullif(ts", 1)
    return _expand(body)


def _body(name: str) -> str:
    lines = (HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def load(name: str) -> str:
    """The full SQL text of ``<name>.sql``; ``@other`` inlines another query."""
    return _expand((HERE / f"{name}.sql").read_text())


def available() -> list[str]:
    """Names of all query SQL files."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "cleaned_log")
