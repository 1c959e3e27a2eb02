"""Row validation that quarantines invalid rows so they can be reported without failing the job."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when


class ValidationResult(NamedTuple):
    """The accepted rows, and the rejected rows with their rejection ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(
    df: DataFrame, id_col: str, reject_rules: Mapping[str, Column]
) -> ValidationResult:
    """Reject rows matching ``reject_rules``, with the first match as the reason. Deduplicate rejects on ``id_col``."""
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_rules.items())
    )
    rejected = (
        df.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .dropDuplicates([id_col])
    )
    return ValidationResult(df.filter(reason.isNull()), rejected)


def is_key_missing() -> Column:
    return expr("doc_key IS NULL OR doc_key = ''")
