"""Run date and report window definitions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

WINDOW_DAYS = 90


@dataclass(frozen=True)
class Period:
    """A run date and its report window, with inclusive start and end dates."""

    run_date: date
    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"start date {self.start} is after end date {self.end}")

    def __str__(self) -> str:
        return f"{self.start} to {self.end}, run on {self.run_date}"

    @classmethod
    def for_run(
        cls, run_date: date, start: date | None = None, end: date | None = None
    ) -> Period:
        """Create the period for a run, defaulting to the 90 full days before the run date."""
        return cls(
            run_date,
            start or run_date - timedelta(days=WINDOW_DAYS),
            end or run_date - timedelta(days=1),
        )

    def days_ago(self, days: int) -> date:
        """Return the date `days` days before the run date."""
        return self.run_date - timedelta(days=days)


# Jobs never read the system clock, so reruns are reproducible. Scheduled runs pass their own period.
DEFAULT_PERIOD = Period.for_run(date(2024, 7, 1))
