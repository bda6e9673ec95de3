"""One large helper object for each Python worker.

Spark reuses its Python workers from stage to stage.  A worker that kept the
tables of every stage it has served would need the memory of all of them at
once, so it keeps only the object asked for last.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_held: dict[tuple[Hashable, ...], object] = {}


def held(make: Callable[..., T], *given: Hashable) -> T:
    """``make(*given)``, built once and let go when another object is asked for."""
    key = (make, *given)
    if key not in _held:
        _held.clear()
        _held[key] = make(*given)
    return _held[key]
