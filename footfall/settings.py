"""Job settings: defaults from a JSON config file, overridden by arguments."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from footfall.sources.storage import StoragePath


def read_json_config(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON configuration or manifest from any file system that Spark can access."""
    return json.loads(StoragePath(spark, path).read_text())


def required_setting(name: str, override: Any, config: Mapping[str, Any] | None) -> Any:
    """Return ``override`` if given, else the configured value. Raise if it is missing or empty."""
    value = override if override is not None else (config or {}).get(name)
    if not value:
        raise ValueError(
            f"{name} is required: give it as an argument or in the configuration"
        )
    return value
