"""Reference SQL of the jobs, as plain DuckDB-compatible SQL over tables named
like the raw inputs.  Each ``<job>.sql`` states what the job of that name
returns and sits beside the job's module; shared definitions live in ``_<fragment>.sql`` and are spliced in
where a statement writes ``{fragment}``.  The test suite runs both and
compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip() for p in _HERE.glob("_*.sql")}


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    for key, body in _fragments().items():
        text = text.replace("{" + key + "}", body)
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
