"""Configurable settings and their default values."""

from dataclasses import dataclass
from datetime import datetime, timezone

SHARED_ROLE = "shared"
SCORE_TAG_SUFFIX = "\\AS"
SCORE_TAG_TYPE = "anomaly"

# Statistics computed for each trailing window, in feature order.
STATISTICS = ("mean", "std", "max", "min", "median", "range")
CROSSING_HOURS = 6

# Differences within this tolerance count as ties, so floating-point summation order cannot flip a comparison.
TIE_MARGIN = 1e-9

# Durations in microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


@dataclass(frozen=True)
class Settings:
    """Feature, model and job parameters. See the README for a description of each."""

    # Signals: the suffix appended to the loop name for each role, and the plant load.
    role_suffixes: tuple[tuple[str, str], ...] = (
        ("sp_int_ext", "_-_SP_Int_Ext"),
        ("mv", "_MV"),
        ("pv_in", "_PV_IN"),
        ("sp", "_SP"),
    )
    shared_signal: str = "JI900PL01\\U"
    operating_load: float = 16.5
    window_hours: tuple[int, ...] = (1, 6, 12)

    # Jobs.
    lookback_hours: int = 12
    latest_rows: int = 15
    run_minutes: int = 15
    score_floor: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)
    backfill_weeks: int = 4
    export_shift_hours: int = 3

    # Models.
    seed: int = 123
    trees: int = 100
    tree_rows: int = 256
    outlier_share: float = 0.05
    nu: float = 0.5
    gamma_factor: float = 1.0
    tolerance: float = 0.001
    contamination: float = 0.05
    compact_rows: int = 2000

    # Partitioning and file sizes.
    block_readings: int = 250_000
    fit_rows: int = 16_000
    file_rows: int = 250_000
    file_models: int = 32

    def __post_init__(self) -> None:
        if not self.window_hours or min(self.window_hours) <= 0:
            raise ValueError(
                "window_hours must hold at least one size, and only positive ones"
            )
        if len(set(self.window_hours)) < len(self.window_hours) or len(
            set(self.roles)
        ) < len(self.roles):
            raise ValueError("window sizes and roles must be distinct")
        if not 0 < self.nu < 1:
            raise ValueError("nu must lie strictly between 0 and 1")
        for name in ("outlier_share", "contamination"):
            if not 0 <= getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 0 and below 1")
        for name in (
            "latest_rows",
            "run_minutes",
            "backfill_weeks",
            "trees",
            "gamma_factor",
            "tolerance",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @property
    def own_roles(self) -> tuple[str, ...]:
        """The loop-specific signal roles, excluding the shared role."""
        return tuple(role for role, _ in self.role_suffixes)

    @property
    def roles(self) -> tuple[str, ...]:
        """All roles, in feature order."""
        return (*self.own_roles, SHARED_ROLE)

    @property
    def measures(self) -> tuple[tuple[str, int], ...]:
        """The (statistic, hours) pairs computed for each role, in feature order."""
        return tuple(
            (statistic, hours)
            for hours in self.window_hours
            for statistic in STATISTICS
            + (("crossings",) if hours == CROSSING_HOURS else ())
        )

    @property
    def feature_names(self) -> tuple[str, ...]:
        """All feature names, such as ``mv_std_6h``. There are 95 with the default settings."""
        return tuple(
            feature_name(role, *measure)
            for role in self.roles
            for measure in self.measures
        )

    @property
    def reach(self) -> int:
        """The length of history that a feature row depends on, in microseconds.

        Crossing counts need twice the crossing window, because each crossing depends on its own trailing window.
        """
        crossing_history_hours = (
            2 * CROSSING_HOURS if CROSSING_HOURS in self.window_hours else 0
        )
        return max(*self.window_hours, crossing_history_hours) * HOUR

    @property
    def lookback(self) -> int:
        """The lookback period of a scoring run, in microseconds."""
        return self.lookback_hours * HOUR

    @property
    def run_interval(self) -> int:
        """The time between scoring runs, in microseconds."""
        return self.run_minutes * MINUTE


def feature_name(signal: str, statistic: str, hours: int) -> str:
    """Return the feature name for a signal, statistic and window size."""
    return f"{signal}_{statistic}_{hours}h"


DEFAULTS = Settings()
