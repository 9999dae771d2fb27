"""DuckDB statements of what the exact queries return.

``snapshot_views.sql`` defines common table expressions over the feed and log
tables (routing, cleaning, the current and previous snapshots, chain minima);
each other file is one query's SELECT over them.  ``statement(name)`` glues the
two together.  They state the same semantics independently of the Spark code
and are used to test it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "snapshot_views")


def statement(name: str) -> str:
    views = (_HERE / "snapshot_views.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    views = views.strip().rstrip(",")
    if body[:5].upper() == "WITH ":
        return f"WITH {views},\n{body[5:]}"
    return f"WITH {views}\n{body}"
