"""Write data quality findings to a report, and log a warning or raise an error that references it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from isohyet.errors import GateError
from isohyet.session import new_scratch_path

logger = logging.getLogger(__name__)

# Maximum number of findings to include in a message. The report contains all of them.
MAX_EXAMPLES = 20


@dataclass(frozen=True)
class FindingsReport:
    """The full set of findings, saved as Parquet at ``path`` in shared storage."""

    findings: DataFrame
    path: str
    message: str


def report(title: str, findings: DataFrame) -> FindingsReport | None:
    """Write the findings to Parquet and return a report, or return None if there are no findings."""
    if findings.isEmpty():
        return None
    path = new_scratch_path(findings.sparkSession, "findings")
    findings.write.parquet(path)
    saved_df = findings.sparkSession.read.schema(findings.schema).parquet(path)
    sample_rows = saved_df.orderBy(*saved_df.columns).take(MAX_EXAMPLES + 1)
    examples = [" ".join(map(str, row)) for row in sample_rows[:MAX_EXAMPLES]]
    if len(sample_rows) > MAX_EXAMPLES:
        examples.append(f"and {saved_df.count() - MAX_EXAMPLES} more")
    return FindingsReport(
        saved_df, path, f"{title}: {'; '.join(examples)} (all listed in {path})"
    )


def warn_on_findings(title: str, findings: DataFrame) -> FindingsReport | None:
    """Log a warning if there are any findings, attaching the report to the log record as ``report``."""
    if findings_report := report(title, findings):
        logger.warning("%s", findings_report.message, extra={"report": findings_report})
    return findings_report


def raise_on_findings(title: str, findings: DataFrame) -> None:
    """Raise a GateError containing all findings, if there are any."""
    if findings_report := report(title, findings):
        raise GateError(findings_report.message, findings_report.findings)
