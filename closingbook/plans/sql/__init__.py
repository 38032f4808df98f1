"""DuckDB reference SQL for the jobs, one file per job, used by the tests.

Files refer to the input tables by name (``auction_book``, ``index_weights``, ...)
and may use the marker ``/*panel*/`` for the grid panel subquery, which
``load`` expands from ``grid_panel.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PANEL_MARKER = "/*panel*/"


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "grid_panel")


def load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    if PANEL_MARKER in text:
        panel = (HERE / "grid_panel.sql").read_text().strip().rstrip(";")
        text = text.replace(PANEL_MARKER, f"({panel})")
    return text
