"""Reference SQL kept beside the operators as an independent statement of their results.

Each ``<query>.sql`` file is written for DuckDB over the input tables registered as
views under their table names; the test suite compares every job with it.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def names() -> list[str]:
    return sorted(_index())


def load(name: str) -> str:
    return _index()[name].read_text()
