"""Exceptions that identify which input caused a job to fail."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

_READ_ERROR_PATTERN = re.compile(
    r"\[(?:FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER)[A-Z_.]*\] ([^\n]*)"
)


class InputError(Exception):
    """Base exception for missing or invalid input."""


class MissingInputError(InputError):
    """A required table is missing."""


class MissingColumnError(InputError):
    """A table is missing a required column."""


class UnreadableInputError(InputError):
    """A file exists but is corrupt or does not match the declared types."""


@contextmanager
def reporting_unreadable_files() -> Iterator[None]:
    """Re-raise Spark read failures as a concise ``UnreadableInputError`` naming the file. Also works as a decorator.

    Corrupt files are never skipped, because totals that silently omit a state would still look valid.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_match = _READ_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        raise UnreadableInputError(error_match.group(1)) from error
