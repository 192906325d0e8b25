"""Keep a restarted job from continuing work that was begun with other settings."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from linkloom.sources import files
from linkloom.sources.tables import create_literal_table
from linkloom.sources.text import write_lines


class SettingsMismatchError(ValueError):
    """Raised when a run is resumed with settings that differ from its original ones."""


def save_or_validate_settings(
    spark: SparkSession, run_dir: str, settings: Mapping[str, object]
) -> None:
    """Save the settings of a new run in ``run_dir``, or validate them against the saved ones."""
    path = f"{run_dir}/settings"
    settings_json = json.dumps(settings, sort_keys=True, default=str)
    if files.prepare_output_if_needed(spark, path):
        write_lines(
            create_literal_table(spark, [(settings_json,)], "line STRING"), path
        )
    elif (saved_json := spark.read.text(path).first().value) != settings_json:
        raise SettingsMismatchError(
            f"{run_dir} was begun with {saved_json}, not with {settings_json}"
        )
