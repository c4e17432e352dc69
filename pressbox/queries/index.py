"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pressbox.queries import (
    audits,
    careers,
    feeds,
    models,
    players,
    published,
    ratings,
    rosters,
    storage,
    teams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    feeds,
    storage,
    published,
    teams,
    players,
    careers,
    rosters,
    ratings,
    audits,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
