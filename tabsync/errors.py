"""Error types and error handling for loads."""

from __future__ import annotations

import logging
from collections.abc import Callable
from enum import StrEnum

_log = logging.getLogger(__name__)


class ErrorKind(StrEnum):
    """The failure cause recorded in the audit log."""

    UNKNOWN_SYSTEM = "unknown_system"
    NO_NAME = "no_name"
    NO_PATH = "no_path"
    MISSING_FILE = "missing_file"
    HIDDEN_FILE = "hidden_file"
    BAD_HEADER = "bad_header"
    MISSING_TABLE = "missing_table"
    BAD_CURSOR = "bad_cursor"
    DRIFT = "drift"
    BAD_TARGET = "bad_target"
    UNEXPECTED = "unexpected"


class LoadError(Exception):
    """Raised when a load cannot continue. The message has the form ``kind: detail``."""

    def __init__(self, kind: ErrorKind, detail: str) -> None:
        super().__init__(kind, detail)
        self.kind = kind
        self.detail = detail

    def __str__(self) -> str:
        return f"{self.kind}: {self.detail}"


class MissingTableError(FileNotFoundError):
    """Raised when no table, store or index has been saved at the given path."""


def try_load_step[T](step: Callable[[], T]) -> T | LoadError:
    """Run ``step`` and return its result, or return a ``LoadError`` on failure so other loads can continue."""
    try:
        return step()
    except LoadError as error:
        return error
    except Exception as exc:
        _log.exception("a load failed unexpectedly")
        return LoadError(ErrorKind.UNEXPECTED, f"{type(exc).__name__}: {exc}")
