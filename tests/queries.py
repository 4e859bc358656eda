"""Find a query's library function by name among the plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["behavior", "logins", "entities", "text", "edits", "counters", "agents", "shopping", "feeds"]


def query_function(name: str):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"eventide.plans.{mod}")
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
