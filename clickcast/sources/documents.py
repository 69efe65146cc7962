"""Read and write small JSON documents, such as model metadata or run settings."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from clickcast.sources import folders


def write_json(spark: SparkSession, document: Mapping[str, Any], path: str) -> None:
    """Write ``document`` to a new JSON file."""
    folders.write_text(spark, json.dumps(document, indent=2) + "\n", path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file."""
    return json.loads(folders.read_text(spark, path))


def require_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Save ``settings`` in ``folder`` on first use, and raise if a later run's settings differ."""
    path = f"{folder}/_settings.json"
    expected = {name: str(value) for name, value in settings.items()}
    folders.write_atomic_if_absent(
        spark, path, lambda tmp_path: write_json(spark, expected, tmp_path)
    )
    if (actual := read_json(spark, path)) != expected:
        raise ValueError(f"The work in {folder} began with other settings: {actual}")
