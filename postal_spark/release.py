"""A release: the sixteen source tables as cleaned, typed DataFrames.

Each table carries its typed rows and, when it was parsed from raw text
lines, the cleaned text fields before typing (``staged``), which the
integrity checks need to report integers that hold other text and lines with
too few fields.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from .schema import SPECS, TableSpec


@dataclass(frozen=True)
class SourceTable:
    name: str
    typed: DataFrame
    staged: DataFrame | None = None

    @property
    def spec(self) -> TableSpec:
        return SPECS[self.name]

    def rows(self) -> DataFrame:
        """Typed rows with exactly the spec's columns."""
        return self.typed.select(*self.spec.column_names)


class Release(Mapping[str, SourceTable]):
    """Logical table name -> SourceTable; lazily evaluated DataFrames."""

    def __init__(self, tables: Mapping[str, SourceTable]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> SourceTable:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def df(self, name: str) -> DataFrame:
        """Typed rows of one table."""
        return self._tables[name].rows()

    def subset(self, names) -> Release:
        return Release({n: self._tables[n] for n in names if n in self._tables})
