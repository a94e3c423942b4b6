"""Parameters of the dataset build, with the defaults the daily job uses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Feeds assigned to rectangular areas by default: client feed 1-5 and tagged feed 50.
DEFAULT_BOX_TYPES = ("1", "2", "3", "4", "5", "50")
# Other feed presets of area assignment.
PARTNER_BOX_TYPES = ("1", "2", "3", "4", "5", "60")
PARTNER_ONLY_TYPES = ("60",)
TAGGED_ONLY_TYPES = ("50",)

DEFAULT_ZONE = "Asia/Seoul"


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds of the ground-truth quality filter.

    A scan needs more than ``min_aps`` declared APs and one passing branch:
    outdoor (``in_out_none`` 2), indoor (1), unknown (0) or the tagged feed (50).
    """

    min_aps: int = 2
    outdoor_provider: int = 2
    outdoor_max_accuracy: float = 21
    outdoor_min_numsat: int = 11
    outdoor_max_dop: float = 2.55
    indoor_max_accuracy: float = 35
    unknown_max_accuracy: float = 39
    tagged_type: int = 50
    tagged_max_accuracy: float = 21
    tagged_min_numsat: int = 11


@dataclass(frozen=True)
class BuildParams:
    """Everything the daily fingerprint build depends on besides its inputs."""

    as_of: dt.date = dt.date(2024, 4, 12)
    window_begin_days: int = 30
    window_end_days: int = 2
    quality: QualityLimits = field(default_factory=QualityLimits)
    box_types: tuple[str, ...] = DEFAULT_BOX_TYPES
    # None applies the polygon rule to every feed.
    polygon_types: tuple[str, ...] | None = None
    min_support: int = 10
    recent_days: int = 5
    # Movable-AP rule: coordinates scaled to micro-degrees, snapped to a grid.
    spread_scale: int = 1_000_000
    spread_cell: int = 200
    spread_limit: int = 1130
    split_seed: int = 42
    train_ratio: float = 0.8
    # Side of the grid cells (micro-degrees) used to equi-join scans to areas.
    area_join_cell: int = 10_000
    zone: str = DEFAULT_ZONE

    @property
    def window_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.window_begin_days)

    @property
    def window_end(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.window_end_days)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
