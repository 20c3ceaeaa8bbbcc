"""Exceptions raised during a load."""

from __future__ import annotations

from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from docsink.plans.report import LoadReport


class DocsinkError(Exception):
    """Base class for docsink errors. ``fault`` is a short error code used in reports."""

    fault = "failed"


class LoadRefused(DocsinkError, ValueError):
    """Validation failed before any data was written. ``fault`` identifies the failed check."""

    def __init__(self, fault: str, message: str):
        super().__init__(f"{fault}: {message}")
        self.fault = fault


class DeliveryError(DocsinkError):
    """A request failed and cannot be retried."""

    fault = "undelivered"


class UnconfirmedChange(DeliveryError):
    """The cluster did not acknowledge a change. The change may still take effect."""


class LoadFailed(DocsinkError):
    """The target did not accept all documents in a load."""

    fault = "not_accepted"

    def __init__(self, report: LoadReport):
        failed = report.failed
        total = report.failed + report.accepted
        reason = f" ({report.error})" if report.error else ""
        super().__init__(
            f"{failed} of {total} documents were not accepted{reason}; "
            f"they are kept in {report.dead_letter_folder}"
        )
        self.report = report


class LoadStopped(LoadFailed, DeliveryError):
    """A load failed because entire requests were undelivered. Writes are not rolled back."""


class SnapshotTimeout(DocsinkError):
    """The new generation was published, but a running snapshot blocked deletion of the old ones."""

    fault = "snapshot_timeout"
