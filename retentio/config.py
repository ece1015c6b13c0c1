"""Shared vocabulary and default settings of the retention jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
WEEK_MS = 7 * DAY_MS

# Page names of the activity log that the jobs test for.
PAGE_SONG = "NextSong"
PAGE_THUMBS_UP = "Thumbs Up"
PAGE_THUMBS_DOWN = "Thumbs Down"
PAGE_CANCEL_CONFIRM = "Cancellation Confirmation"
PAGE_ADVERT = "Roll Advert"

# auth values with a meaning for cleaning and the timeline.
AUTH_GUEST = "Guest"
AUTH_CANCELLED = "Cancelled"
AUTH_LOGGED_IN = "Logged In"

# Fields every log record must carry (absent, null or "" count as missing).
REQUIRED_FIELDS = ("ts", "sessionId", "page", "auth", "level", "itemInSession")

# The 19 columns of the typed activity log, in file order.
LOG_COLUMNS = (
    ("seq", "bigint"),
    ("ts", "bigint"),
    ("userId", "string"),
    ("sessionId", "bigint"),
    ("page", "string"),
    ("auth", "string"),
    ("level", "string"),
    ("itemInSession", "bigint"),
    ("song", "string"),
    ("artist", "string"),
    ("length", "double"),
    ("location", "string"),
    ("userAgent", "string"),
    ("gender", "string"),
    ("registration", "bigint"),
    ("firstName", "string"),
    ("lastName", "string"),
    ("method", "string"),
    ("status", "int"),
)
LOG_COLUMN_NAMES = tuple(name for name, _ in LOG_COLUMNS)
LOG_DDL = ", ".join(f"{name} {kind}" for name, kind in LOG_COLUMNS)


@dataclass(frozen=True)
class Schedule:
    """Walk-forward schedule: weekly cutoffs, observation and label windows."""

    start_ms: int = 1_743_292_800_000  # 2025-03-30 00:00 UTC
    count: int = 4
    interval_ms: int = WEEK_MS
    window_ms: int = 28 * DAY_MS
    label_ms: int = 14 * DAY_MS

    @property
    def cutoffs(self) -> tuple[int, ...]:
        return tuple(self.start_ms + i * self.interval_ms for i in range(self.count))

    def with_cutoffs(self, cutoffs: tuple[int, ...]) -> "ExplicitSchedule":
        return ExplicitSchedule(tuple(cutoffs), self.window_ms, self.label_ms)


@dataclass(frozen=True)
class ExplicitSchedule:
    """A schedule given as an explicit list of cutoffs (for one-off refreshes)."""

    cutoff_list: tuple[int, ...]
    window_ms: int = 28 * DAY_MS
    label_ms: int = 14 * DAY_MS

    @property
    def cutoffs(self) -> tuple[int, ...]:
        return self.cutoff_list

    @property
    def count(self) -> int:
        return len(self.cutoff_list)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings of the training job: schedule, holdout share and seed."""

    schedule: Schedule = field(default_factory=Schedule)
    test_size: float = 0.3
    seed: int = 42
    family: str = "boosted_smote"


# Decision thresholds of the threshold sweep: 0.10 to 0.75 by 0.05, written out.
THRESHOLDS = (0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60, 0.65, 0.70, 0.75)
DEFAULT_THRESHOLD = 0.10
DRIFT_THRESHOLD = 0.15
