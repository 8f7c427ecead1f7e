"""Column expressions that map metrics to check statuses and quality grades."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, element_at, lit, when

PASS, WARN, FAIL = "pass", "warn", "fail"
INFO, SKIPPED, ERROR = "info", "skipped", "error"

# Ordered by increasing severity. A check's overall status is that of its most severe finding.
STATUSES = (SKIPPED, INFO, PASS, WARN, FAIL, ERROR)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null (unknown) condition to false."""
    return coalesce(condition, lit(False))


def fail_if(condition: Column) -> Column:
    return when(condition, FAIL).otherwise(PASS)


def warn_if(condition: Column) -> Column:
    return when(condition, WARN).otherwise(PASS)


def severity(status: Column) -> Column:
    """Return the severity rank of a status. Higher is more severe."""
    return array_position(lit(list(STATUSES)), status).cast("int")


def worst_status(status: Column) -> Column:
    """Aggregate statuses to the most severe one."""
    return element_at(lit(list(STATUSES)), F.max(severity(status)))


def grade(n_failed: Column) -> Column:
    """Map the number of failed checks to a quality grade. Warnings do not affect it."""
    return (
        when(n_failed == 0, "excellent")
        .when(n_failed <= 2, "good")
        .otherwise("needs_improvement")
    )
