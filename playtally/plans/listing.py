"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playtally.plans import (
    feed,
    history,
    market,
    modelling,
    predictions,
    replay,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (history, market, modelling, streams, predictions, feed, replay)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
