"""Keyed merge-on-read tables, where the cost of a merge depends only on the incoming rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimtrail.sources.tables import StoredTable


@dataclass(frozen=True)
class MergedTable:
    """A table that appends changes to ``versions`` and deduplicates them on read with ``resolve``.

    ``resolve`` must be insensitive to row order and duplicates, like a minimum or maximum per key,
    so that an interrupted merge is safe to retry. If ``versions`` is bucketed by that key, reads
    need no shuffle.
    """

    versions: StoredTable
    resolve: Callable[[DataFrame], DataFrame]

    def merge(self, df: DataFrame) -> "MergedTable":
        """Deduplicate ``df`` and append it, without reading or rewriting existing data files."""
        write = self.versions.append if self.versions.exists() else self.versions.save
        write(self.resolve(df))
        return self

    def read(self) -> DataFrame:
        return self.resolve(self.versions.read())

    def compact(self) -> None:
        """Rewrite the table without its superseded rows, to make reads cheaper."""
        self.versions.rewrite(self.resolve)
