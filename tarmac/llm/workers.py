"""Values that outlive a task in the Python worker that runs it."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

_STORE = "tarmac_worker_values"


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` built the first time that this process asked for ``key``.

    This package travels with each task, which gets variables of its own, so
    the values lie in a module that only the process knows.  Use it for a few
    values of bounded size, such as a tokenizer.
    """
    values = vars(sys.modules.setdefault(_STORE, types.ModuleType(_STORE)))
    if key not in values:
        values[key] = make()
    return values[key]
