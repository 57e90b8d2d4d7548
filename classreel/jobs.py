"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from classreel.plans import (
    catalog,
    classrooms,
    dumps,
    exports,
    lookups,
    models,
    network,
    publishing,
    ratings,
    recommendations,
    tags,
    teaching,
    votes,
)
from classreel.streaming import app_state as live_state
from classreel.streaming import catalog as live_catalog
from classreel.streaming import classrooms as live_classrooms
from classreel.streaming import ratings as live_ratings
from classreel.streaming import votes as live_votes

_MODULES = (
    exports,
    catalog,
    tags,
    recommendations,
    publishing,
    dumps,
    lookups,
    ratings,
    votes,
    classrooms,
    teaching,
    network,
    models,
    live_catalog,
    live_ratings,
    live_votes,
    live_classrooms,
    live_state,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
