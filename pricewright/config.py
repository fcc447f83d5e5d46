"""Run a job from a JSON configuration.

`inputs` is a directory of tables or a mapping from table name to path. Every other key sets the job
parameter of the same name. Jobs can share a config file, as each ignores keys it does not accept.
"""

import inspect
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.dates import Month
from pricewright.models.boosting import BoostingSettings
from pricewright.sources.files import read_json
from pricewright.streaming.runner import Pace

Job = Callable[..., DataFrame]


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_JSON_CONVERTERS: dict[type, Callable[[Any], Any]] = {
    Month: Month.parse,
    date: date.fromisoformat,
    datetime: _parse_timestamp,
    BoostingSettings: lambda overrides: BoostingSettings(**overrides),
    Pace: lambda limits: Pace(**limits),
}


def parameters_of(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's configurable parameters, excluding the session and input source."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def run_job(spark: SparkSession, job: Job, config: Mapping[str, Any]) -> DataFrame:
    if "inputs" not in config:
        raise ValueError("the configuration does not say where the inputs are")
    job_kwargs = {
        name: _JSON_CONVERTERS.get(parameter.annotation, lambda value: value)(
            config[name]
        )
        for name, parameter in parameters_of(job).items()
        if name in config
    }
    return job(spark, config["inputs"], **job_kwargs)


def run_job_from_config_file(
    spark: SparkSession, job: Job, config_path: str, **overrides: Any
) -> DataFrame:
    """Run a job using a JSON config file, which may be on cluster storage."""
    return run_job(spark, job, read_json(spark, config_path) | overrides)
