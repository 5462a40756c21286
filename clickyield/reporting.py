"""Report job size and quality metrics through the ``clickyield`` logger."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger("clickyield")


def report(subject: str, **figures: object) -> None:
    """Log the given metrics and expose them to handlers as the record's ``figures`` attribute."""
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    _log.info(
        "%s: %s", subject, message, extra={"subject": subject, "figures": figures}
    )


def report_row_counts(
    subject: str, df: DataFrame, column: str, values: Sequence[str]
) -> None:
    """Log the row count for each of the given ``values`` of ``column``."""
    counts = df.agg(
        *[F.count_if(F.col(column) == value).alias(value) for value in values]
    ).first()
    report(subject, **counts.asDict())
