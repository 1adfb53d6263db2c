"""Retry and failure handling for refresh stages."""

import logging
from collections.abc import Callable

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails permanently. Downstream stages must not run."""


def run_stage[T](name: str, stage_fn: Callable[[], T], max_attempts: int = 1) -> T:
    """Run ``stage_fn``, which must be idempotent, making up to ``max_attempts`` attempts."""
    for attempt in range(1, max_attempts):
        try:
            return stage_fn()
        except Exception as error:
            log.warning("Attempt %d at the %s stage failed: %s", attempt, name, error)
    try:
        return stage_fn()
    except Exception as error:
        raise StageFailed(f"The {name} stage failed: {error}") from error
