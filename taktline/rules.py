"""Plant-specific business rules for interpreting production logs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from taktline.functions.clock import MINUTE
from taktline.functions.status import MILESTONE_BITS


@dataclass(frozen=True)
class Rules:
    """Thresholds and status values used to build windows and classify cycles.

    A line's latest window lasts ``open_window_seconds`` until the next request closes it. A cycle
    longer than ``overlong_seconds`` is flagged as discarded. A cycle is completed if a status word
    exactly matches one of ``completed_words``; the defaults cover manual and automatic unit flips.
    A cycle is uninterrupted if any of the ``audit_bits`` was set before the next request.
    """

    open_window_seconds: int = 10 * MINUTE
    overlong_seconds: int = 30 * MINUTE
    completed_words: Sequence[int] = (59, 63)
    audit_bits: Sequence[int] = (
        MILESTONE_BITS["side_b_end"],
        MILESTONE_BITS["process_end"],
    )

    def __post_init__(self) -> None:
        for name in ("completed_words", "audit_bits"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if not set(self.audit_bits) <= set(MILESTONE_BITS.values()):
            raise ValueError(
                f"audit bits must be among {list(MILESTONE_BITS.values())}"
            )


DEFAULT_RULES = Rules()
