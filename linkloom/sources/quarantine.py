"""Malformed-line handling for ingestion jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from linkloom.sources.scratch import observe_metrics
from linkloom.sources.text import write_lines

_log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters malformed lines."""


def quarantine_lines(
    malformed_df: DataFrame, quarantine_path: str | None, strict: bool = False
) -> int:
    """Count and report malformed lines, writing them unchanged to ``quarantine_path`` if given.

    Jobs call this before writing their output, so a strict-mode failure leaves no partial output.

    Raises:
        MalformedInputError: If ``strict`` is set and any line is malformed.
    """
    if quarantine_path:
        observed_df, observation = observe_metrics(malformed_df.select("line"))
        write_lines(observed_df, quarantine_path)
        count = observation.get["rows"]
    else:
        count = malformed_df.count()
    if count:
        message = f"{count} malformed lines" + (
            f", kept in {quarantine_path}" if quarantine_path else ""
        )
        if strict:
            raise MalformedInputError(message)
        _log.warning("skipping %s", message)
    return count
