"""Job registry. A job is a public function in a job module whose first parameters are ``spark`` and ``source``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from thermocast.plans import (
    evaluation,
    features,
    forecasts,
    ingestion,
    linear,
    monitoring,
    observations,
    pooled,
    release,
    summaries,
    tracking,
    training,
)
from thermocast.streaming import deliveries as delivery_streams
from thermocast.streaming import observations as observation_streams
from thermocast.streaming import service as service_streams
from thermocast.streaming import training as training_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingestion,
    observations,
    features,
    linear,
    pooled,
    training,
    evaluation,
    summaries,
    tracking,
    release,
    forecasts,
    monitoring,
    delivery_streams,
    observation_streams,
    training_streams,
    service_streams,
)


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source"]


JOBS: dict[str, Job] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(name, member) and member.__module__ == module.__name__
}
