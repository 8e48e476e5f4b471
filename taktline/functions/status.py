"""Decode the controller's status word, a bitmask whose six low bits accumulate over a cycle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, get, lit, when, zeroifnull

from taktline.functions.columns import ColumnOrName, as_column

# Bit flag for each milestone, in process order.
MILESTONE_BITS = {
    "side_a_start": 1,
    "side_a_end": 2,
    "auto_flip": 4,
    "side_b_start": 8,
    "side_b_end": 16,
    "process_end": 32,
}
PHASE_MASK = sum(MILESTONE_BITS.values())

# Display labels for phases 1 to 6, no bits set, and an invalid status word.
PHASE_LABELS = tuple(
    f"start_phase_{number}" for number in range(1, len(MILESTONE_BITS) + 1)
)
NO_STATUS = "no_status"
NO_STATES = "no_states"
INVALID_VALUE = "invalid_value"

# Labels indexed by state number.
STATE_LABELS = (NO_STATUS, *PHASE_LABELS, INVALID_VALUE)

_STATUS_WORD_LIMIT = float(2**63)


def status_word(status: ColumnOrName) -> Column:
    """Truncate a raw status to a 64-bit integer; return null if it is null, NaN or out of range."""
    status = as_column(status)
    return when(
        (status >= -_STATUS_WORD_LIMIT) & (status < _STATUS_WORD_LIMIT),
        status.cast("bigint"),
    )


def has_milestone(word: ColumnOrName, milestone: str) -> Column:
    """Check whether the milestone's bit is set in ``word``."""
    return as_column(word).bitwiseAND(MILESTONE_BITS[milestone]) != 0


def phase_bits(word: ColumnOrName) -> Column:
    """Extract the six low bits of ``word``."""
    return as_column(word).bitwiseAND(PHASE_MASK)


def current_phase(word: ColumnOrName) -> Column:
    """Return the position (1 to 6) of the highest set phase bit, or 0 if none is set."""
    return _entry(
        [bits.bit_length() for bits in range(PHASE_MASK + 1)], phase_bits(word)
    )


def current_state(status: ColumnOrName) -> Column:
    """Return the state number of a raw status, treating null as no bits set."""
    invalid_state = lit(STATE_LABELS.index(INVALID_VALUE))
    return coalesce(current_phase(status_word(zeroifnull(status))), invalid_state)


def state_label(state: ColumnOrName) -> Column:
    """Return the label for a state number."""
    return _entry(STATE_LABELS, as_column(state))


def current_label(status: ColumnOrName) -> Column:
    """Return the label of the highest phase set in a raw status."""
    return state_label(current_state(status))


def history_text(status: ColumnOrName) -> Column:
    """Return the space-separated labels of all phases set in a raw status, lowest first."""
    phases = list(zip(PHASE_LABELS, MILESTONE_BITS.values()))
    labels_by_mask = [
        " ".join(label for label, bit in phases if bits & bit) or NO_STATES
        for bits in range(PHASE_MASK + 1)
    ]
    labels = _entry(labels_by_mask, phase_bits(status_word(zeroifnull(status))))
    return coalesce(labels, lit(INVALID_VALUE))


def _entry(constants: Sequence[int | str], index: Column) -> Column:
    """Look up a value in a constant array, which is cheaper per row than chained conditions."""
    return get(expr(f"array({', '.join(map(repr, constants))})"), index.cast("int"))
