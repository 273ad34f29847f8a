"""What a Python worker keeps between tasks: the tables of one operator at a time.

Workers are reused by later tasks, also those of other operators.  Keeping the
last operator's tables saves building them for every task; dropping them when
another operator starts keeps a long pipeline's memory at that of its largest
stage.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_held: dict[Any, Any] = {}


def held(key: Any, build: Callable[[], Any]) -> Any:
    """What ``build`` returned for ``key``, built anew if another operator has run since."""
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


def release() -> None:
    """Drop what earlier tasks kept; called by operators that keep nothing."""
    _held.clear()
