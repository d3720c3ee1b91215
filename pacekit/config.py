"""Business constants and job parameters.

Every rule of the pacing workload is a parameter with the operation's default.  Jobs take a
:class:`PanelConfig` (extraction rules) and a :class:`JobConfig` (windows, moments and model
settings) so that a deployment can change them without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Agreement states that count as a closed agreement.
VALID_STATUSES = (1, 3, 12)
# Installment number of the agreement itself (later installments are 1, 2, ...).
AGREEMENT_INSTALLMENT = 0
# Clock hours of the working day, both inclusive: 08:00:00 to 19:59:59.
FIRST_HOUR = 8
LAST_HOUR = 19
# Weekdays kept in the panel, as Spark's dayofweek numbers (Sunday = 1): Monday..Friday.
BUSINESS_WEEKDAYS = (2, 3, 4, 5, 6)
# A refresh is a load by this loader with strictly more new clients than this bound.
REFRESH_LOADER = 1
REFRESH_MIN_NEW_CLIENTS = 10000
# Regime labels and the upper bounds (days since refresh, inclusive) of the first two.
POST_REFRESH = "post_refresh"
ABSORPTION = "absorption"
STEADY = "steady"
RECENT = "recent"
REGIMES = (POST_REFRESH, ABSORPTION, STEADY)
REGIME_BOUNDS = (5, 15)
# Days since refresh assumed when none is known, for the models.
IMPUTED_DAYS_SINCE = 30
# The seven features of the hourly model, in the fixed order used for distances.
BAND_FEATURES = (
    "hour",
    "days_since_refresh",
    "weekday_sin",
    "weekday_cos",
    "cum_lag",
    "source_flag",
    "early_total",
)
# Hours whose counts form the early-day total feature.
EARLY_HOURS = (8, 9)
# Load classes by rows loaded: routine below the first bound, reshuffle from the second.
VOLUME_BOUNDS = (500, 10000)


@dataclass(frozen=True)
class PanelConfig:
    """Extraction rules for the hourly panel."""

    start: dt.date = dt.date(2025, 11, 3)
    end: dt.date = dt.date(2026, 5, 8)
    statuses: tuple = VALID_STATUSES
    installment: int = AGREEMENT_INSTALLMENT
    first_hour: int = FIRST_HOUR
    last_hour: int = LAST_HOUR
    weekdays: tuple = BUSINESS_WEEKDAYS
    refresh_loader: int = REFRESH_LOADER
    refresh_min_new: int = REFRESH_MIN_NEW_CLIENTS
    regime_bounds: tuple = REGIME_BOUNDS

    def with_window(self, start: dt.date, end: dt.date) -> "PanelConfig":
        return PanelConfig(
            start=start,
            end=end,
            statuses=self.statuses,
            installment=self.installment,
            first_hour=self.first_hour,
            last_hour=self.last_hour,
            weekdays=self.weekdays,
            refresh_loader=self.refresh_loader,
            refresh_min_new=self.refresh_min_new,
            regime_bounds=self.regime_bounds,
        )

    @property
    def hours(self) -> tuple:
        return tuple(range(self.first_hour, self.last_hour + 1))


@dataclass(frozen=True)
class JobConfig:
    """Parameters of the model, evaluation and live jobs."""

    panel: PanelConfig = field(default_factory=PanelConfig)
    # Holdout: the last n distinct days are test.
    holdout_days: int = 30
    # Head split: the first train_n days train, the last test_n days test.
    head_train_days: int = 100
    head_test_days: int = 30
    # Walk-forward folds.
    n_folds: int = 4
    fold_size: int = 10
    # Nearest neighbours.
    band_k: int = 20
    close_k: int = 10
    grid_ks: tuple = (5, 7, 10, 15, 20)
    ablation_k: int = 10
    # The source whose rows get source_flag = 1.
    positive_source: str = "legacy_00"
    # Short recent window for the hour-only study.
    short_window_start: dt.date = dt.date(2026, 4, 7)
    short_window_train_days: int = 17
    # Ridge penalty on the weights (intercept not penalised).
    ridge_lambda: float = 1.0
    # Hybrid model.
    hybrid_min_volume: int = 5
    hybrid_baseline_hours: tuple = (18, 19)
    # Live view.
    as_of: dt.datetime = dt.datetime(2026, 5, 8, 14, 30, 0)
    # The source whose rows get source_flag = 1 where sources carry their databases' names.
    live_positive_source: str = "cob00_00"
    # A closed hour is low from this delta down; this many low hours in a row are an alert.
    alert_delta: int = -3
    alert_hours: int = 2
    # Days whose pacing table is computed again, counted back from the panel's last.
    replay_days: int = 30
    # A projection is reliable from the hour on whose mean error stays below so many percent.
    reliable_percent: float = 20.0
    # Past days that are shown beside today because they began like it.
    similar_days: int = 5
    # Each day's panel is extracted at this hour of the next day.
    extraction_hour: int = 6
    # Days for which staff is planned.
    plan_start: dt.date = dt.date(2026, 5, 11)
    plan_end: dt.date = dt.date(2026, 7, 31)
    # Streaming lateness bound on issue time.
    stream_lateness: str = "4 days"
    # Re-extraction windows: initial stored panel, then the replaced window.
    initial_end: dt.date = dt.date(2026, 3, 31)
    replace_start: dt.date = dt.date(2026, 3, 23)


DEFAULT_PANEL = PanelConfig()
DEFAULT_JOB = JobConfig()
