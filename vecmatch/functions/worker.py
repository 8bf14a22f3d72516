"""Objects that a Python worker process makes once and keeps for all its tasks.

Functions of this package reach the workers by value, so their module globals are new in every
task. A loaded model or tokenizer kept here survives until the worker process ends.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

T = TypeVar("T")

_STORE = "_vecmatch_worker_objects"


def once_per_worker(key: Hashable, make: Callable[[], T]) -> T:
    """The object of ``key`` in this process, made by ``make`` at the first call."""
    store = sys.modules.setdefault(_STORE, ModuleType(_STORE)).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
