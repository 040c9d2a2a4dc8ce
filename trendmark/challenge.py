"""The weight-loss challenge that goals, trends and progress are measured against."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Challenge:
    """A challenge runs from ``start`` to ``end`` (both included).

    The goal falls linearly from the subject's starting weight by
    ``monthly_rate`` of that weight per month of ``month_days`` days, without
    compounding.
    """

    start: dt.date = dt.date(2025, 7, 24)
    end: dt.date = dt.date(2025, 12, 25)
    monthly_rate: float = 0.015
    month_days: float = 30.437

    @property
    def days(self) -> int:
        """Whole days from start to end; the last day number of the challenge."""
        return (self.end - self.start).days

    def goal_factor(self, x: float) -> float:
        """Goal as a fraction of the starting weight ``x`` days after the start."""
        return 1.0 - self.monthly_rate * (x / self.month_days)


DEFAULT_CHALLENGE = Challenge()
