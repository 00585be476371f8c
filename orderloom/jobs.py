"""Registry of the library's jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom import (
    analytics,
    bronze,
    changes,
    gold,
    matching,
    models,
    plans,
    silver,
    streaming,
)

PACKAGES = (
    plans,
    bronze,
    silver,
    gold,
    changes,
    streaming,
    analytics,
    matching,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
