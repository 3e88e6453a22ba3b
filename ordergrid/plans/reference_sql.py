"""Reference SQL that states what a job returns, for checking it in another engine.

Each file in ``sql/`` is one query over the raw tables, registered as views
under their own names (``order_export``, ``status_buckets``, ...). A line
``-- include: NAME`` pulls in the shared common-table expressions of
``sql/NAME.sql``, such as the current star.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_SHARED = {"current_star", "export_star", "star_tables", "_stand_in_scores"}


def load(name: str) -> str:
    """The query's SQL with every include expanded (includes may nest)."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    out = []
    for line in text.splitlines():
        if line.strip().startswith("-- include:"):
            out.append(load(line.split(":", 1)[1].strip()).rstrip())
        else:
            out.append(line)
    return "\n".join(out)


def names() -> list[str]:
    """Every job with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _SHARED)
