"""Where a pipeline keeps its tables: ``<root>/{bronze,silver,quarantine}/<table>``."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Store:
    root: str

    def _at(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def bronze(self, table: str) -> str:
        return self._at("bronze", table)

    def silver(self, table: str) -> str:
        return self._at("silver", table)

    def quarantine(self, table: str) -> str:
        return self._at("quarantine", table)

    def fields(self, table: str) -> str:
        """The register of the fields with which each snapshot was landed."""
        return self._at("_fields", table)

    def copies(self, table: str) -> str:
        """Every extract's copy of each version, and the copies from before, for taking extracts back."""
        return self._at("_copies", table)

    def changes(self, table: str) -> str:
        """What each merge added to or changed in a history."""
        return self._at("changes", table)

    def erased(self) -> str:
        """Ids of the people whose data was erased, one table per request."""
        return self._at("_erased", "ids")

    def erasure(self, request: str) -> str:
        """Progress and receipt of one request for erasure."""
        return self._at("_erased", f"requests/{request}")

    def progress(self, job: str) -> str:
        """Markers of the snapshots a resumable job has committed."""
        return self._at("_progress", job)
