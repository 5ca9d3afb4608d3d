"""Exceptions raised by tillwater jobs."""

from collections.abc import Mapping


class LakeError(Exception):
    """Base class for this package's exceptions."""


class TableNotFoundError(LakeError):
    """A required table has not been declared, exported or published."""


class TableExistsError(LakeError):
    """The table being created has already been published."""


class WriteConflictError(LakeError):
    """Two jobs modified the same table concurrently, and the later commit was rejected."""


class TimestampMismatchError(LakeError):
    """Timestamps read from a database do not match the stored values."""


class SchemaMismatchError(LakeError):
    """The data is missing a column required by the table schema."""


class RowCountMismatchError(LakeError):
    """A rewritten table's row count does not reconcile with its input."""


class QualityGateError(LakeError):
    """A table violated a quality gate rule."""

    def __init__(self, subject: str, rule: str, detail: str):
        super().__init__(f"{subject} failed the rule {rule}: {detail}")
        self.rule = rule


class TableProcessingError(LakeError):
    """A step failed for the tables in ``errors`` and succeeded for the rest."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "; ".join(
                f"{name}: {strip_jvm_stack_trace(error)}"
                for name, error in errors.items()
            )
        )
        self.errors = dict(errors)


def strip_jvm_stack_trace(error: Exception) -> str:
    """Return the error message without the JVM stack trace that Spark appends."""
    return " ".join(str(error).partition("\n\tat ")[0].split())
