"""Physical names of tables: identity, a partial map or a callable."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from ..schema import SPECS

Naming = Mapping[str, str] | Callable[[str], str] | None


class NamingError(ValueError):
    """An unknown logical name, or two tables given one physical name."""


def physical_names(naming: Naming, tables: Iterable[str] | None = None) -> dict[str, str]:
    """Logical -> physical name for the given tables (all tables by default).

    A map may name only logical tables; unmapped tables keep their logical
    names.  Two tables may not share a physical name.
    """
    names = list(tables) if tables is not None else list(SPECS)
    if naming is None:
        full = {n: n for n in SPECS}
    elif callable(naming):
        full = {n: naming(n) for n in SPECS}
    else:
        unknown = sorted(set(naming) - set(SPECS))
        if unknown:
            raise NamingError(f"not a table: {', '.join(unknown)}")
        full = {n: naming.get(n, n) for n in SPECS}
    seen: dict[str, str] = {}
    for logical, physical in full.items():
        if physical in seen:
            raise NamingError(f"tables {seen[physical]} and {logical} both named {physical}")
        seen[physical] = logical
    return {n: full[n] for n in names}
