"""Results of jobs that also produce reports and side outputs."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("rivulet")


@dataclass
class JobResult:
    """A job's main result, the figures it reports and the folders it wrote."""

    frame: DataFrame
    report: dict = field(default_factory=dict)
    outputs: dict = field(default_factory=dict)


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Log ``report`` and store it as one JSON line at ``path`` in the shared folder."""
    log.info("report %s: %s", path, json.dumps(report, ensure_ascii=False, default=str))
    spark.createDataFrame([(json.dumps(report, ensure_ascii=False, default=str),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)
