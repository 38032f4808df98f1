"""Panel specification: which columns name the entity, the session and the tick.

Three window scopes recur everywhere:
  entity series  one stock across days      partitionBy(entity).orderBy(session, tick)
  session series one stock on one day       partitionBy(entity, session).orderBy(tick)
  cross-section  all stocks at one instant  partitionBy(session, tick)
The entity scope is computed first in a plan: its hash partitioning on the entity
also satisfies the session scope, so both share one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PanelSpec:
    entity: str = "stock_id"
    session: str = "date_id"
    tick: str = "seconds_in_bucket"

    @property
    def key(self) -> list[str]:
        return [self.entity, self.session, self.tick]

    @property
    def order(self) -> list[str]:
        """Canonical row order: day, second, stock."""
        return [self.session, self.tick, self.entity]

    def entity_window(self) -> WindowSpec:
        return Window.partitionBy(self.entity).orderBy(self.session, self.tick)

    def session_window(self) -> WindowSpec:
        return Window.partitionBy(self.entity, self.session).orderBy(self.tick)

    def scope_window(self, scope: str) -> WindowSpec:
        if scope == "entity":
            return self.entity_window()
        if scope == "session":
            return self.session_window()
        raise ValueError(f"unknown scope {scope!r}; use 'entity' or 'session'")

    def key_cols(self) -> list[Column]:
        return [F.col(c) for c in self.key]


AUCTION = PanelSpec()
