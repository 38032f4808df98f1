"""Sources and sinks: declared schemas, table readers, the grid panel, file sinks."""

from closingbook.sources.schemas import SCHEMAS
from closingbook.sources.tables import (
    demand_panel,
    feed_rows,
    first_published,
    grid_panel,
    load_panel,
    nan_to_null,
    read_table,
    template_answers,
)

__all__ = [
    "SCHEMAS",
    "demand_panel",
    "feed_rows",
    "first_published",
    "grid_panel",
    "load_panel",
    "nan_to_null",
    "read_table",
    "template_answers",
]
