"""Column-name rules (driver-side, they act on schemas, not on rows)."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

_CAMEL_BOUNDARY = re.compile(r"([a-z])([A-Z])")
_NON_ALNUM_RUN = re.compile(r"[^a-z0-9]+")
_SPACE_RUN = re.compile(r" +")


def normalize_column_name(name: str) -> str:
    """CamelCase export header -> snake_case.

    A space goes between each ASCII lower-case letter and a following ASCII
    upper-case letter, the name is lower-cased and every space becomes an
    underscore. Digits and other characters are kept: ``CO2Level`` gives
    ``co2level`` and ``pH`` gives ``p_h``.
    """
    return _CAMEL_BOUNDARY.sub(r"\1 \2", name).lower().replace(" ", "_")


def normalize_column_names(names: Iterable[str]) -> list[str]:
    """Normalise a whole header and reject two names that collide."""
    out = [normalize_column_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return out


def feature_column_name(value: str) -> str:
    """Component value -> column name: lower-case, each run of characters other
    than a-z and 0-9 becomes one underscore, none at either end."""
    return _NON_ALNUM_RUN.sub("_", value.lower()).strip("_")


def indicator_column_name(value: str) -> str:
    """Normalised brand -> column name: accents dropped, each run of spaces
    becomes one underscore."""
    decomposed = unicodedata.normalize("NFKD", value)
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACE_RUN.sub("_", plain)


def unique_names(names: list[str], what: str) -> list[str]:
    """Raise when generated column names collide (``pH`` and ``PH`` would)."""
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"{what} produce colliding column names: {dupes}")
    return names


def column_range(columns: list[str], start: str, end: str) -> list[str]:
    """Columns from ``start`` to ``end``, both included, in the given order.

    An unknown bound raises; a start after the end gives no columns.
    """
    for bound in (start, end):
        if bound not in columns:
            raise KeyError(f"{bound!r} is not a column; columns are {columns}")
    i, j = columns.index(start), columns.index(end)
    return columns[i : j + 1]
