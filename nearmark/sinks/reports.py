"""Reports of what a job skipped or rejected."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from nearmark.runtime import CheckpointedFrame
from nearmark.sinks.tables import VersionedTable
from nearmark.storage import Folder

log = logging.getLogger(__name__)

REPORTS_DIR = "_reports"


def _get_report_table(
    spark: SparkSession, folder: str | Folder, name: str
) -> VersionedTable:
    return VersionedTable(spark, Folder.at(folder) / REPORTS_DIR / name)


def report(
    findings: DataFrame, folder: Folder, name: str, level: int = logging.WARNING
) -> None:
    """Write ``findings`` as the report ``name`` in an output folder, and log the row count if nonzero.

    The write is skipped if the stored report is identical.
    """
    table = _get_report_table(findings.sparkSession, folder, name)
    if table.holds_exactly(findings):
        count = table.read().count()
    else:
        observation = Observation()
        table.replace(findings.observe(observation, expr("count(*) AS n")))
        count = observation.get["n"]
    if count:
        log.log(
            level,
            "%s: %d, listed in %s",
            name.replace("_", " "),
            count,
            table.folder.uri,
        )


def write_report_if_nonempty(
    findings: CheckpointedFrame, folder: Folder, name: str, *columns: str
) -> None:
    """Call :func:`report` only if there are findings or the report already exists. ``columns`` defaults to all."""
    if findings.rows or folder.holds(f"{REPORTS_DIR}/{name}"):
        report(findings.frame.select(*columns or "*"), folder, name)


def read_report(spark: SparkSession, folder: str | Folder, name: str) -> DataFrame:
    """Read the latest version of the report ``name`` from an output folder."""
    return _get_report_table(spark, folder, name).read()
