"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartscore.plans import (
    campaigns,
    cleaning,
    evaluation,
    exports,
    features,
    orders,
    profiles,
    quality,
    requests,
    sampling,
    scoring,
    streams,
    training,
)

_RAW_TABLE_QUERY_MODULES = (exports, cleaning, quality, orders, profiles)
_PROFILE_QUERY_MODULES = (
    features,
    sampling,
    training,
    scoring,
    requests,
    evaluation,
    campaigns,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in the query modules that takes a `data_dir`, keyed by name."""
    return {
        name: function
        for module in (*_RAW_TABLE_QUERY_MODULES, *_PROFILE_QUERY_MODULES, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
