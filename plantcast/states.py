"""Machine states and how they enter OEE.

The buckets nest: productive states are part of operating time, operating time is part
of planned time. The mapping is a parameter of every OEE operator; these are defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# States counted as productive time (innermost bucket).
PRODUCTIVE_STATES = ("serial_production", "program_running")

# States that, together with the productive ones, make up operating time.
OPERATING_STATES = ("warm_up", "program_tryout", "manual_mode", "powered_on")

# States that, together with operating time, make up planned time.
PLANNED_STATES = (
    "setup",
    "quality_check",
    "scheduled_break",
    "cleaning",
    "service",
    "no_workpiece",
    "no_program",
    "no_tool",
    "no_drawing",
    "repair",
    "breakdown",
    "emergency_stop",
)

# Ready-made ratio columns (percentages) that are never features.
RATIO_COLUMNS = ("performance", "availability")

# States that count as failure downtime.
FAILURE_STATES = ("repair", "breakdown", "emergency_stop")

# Fixed factor applied to availability x performance.
OEE_FACTOR = 0.95

MS_PER_HOUR = 3_600_000.0


@dataclass(frozen=True)
class StateBuckets:
    """Which states fall in each OEE bucket, and the fixed quality factor."""

    productive: tuple[str, ...] = PRODUCTIVE_STATES
    operating_extra: tuple[str, ...] = OPERATING_STATES
    planned_extra: tuple[str, ...] = PLANNED_STATES
    factor: float = OEE_FACTOR
    excluded: tuple[str, ...] = field(default=RATIO_COLUMNS)

    @property
    def operating(self) -> tuple[str, ...]:
        return self.productive + self.operating_extra

    @property
    def planned(self) -> tuple[str, ...]:
        return self.operating + self.planned_extra


DEFAULT_BUCKETS = StateBuckets()
