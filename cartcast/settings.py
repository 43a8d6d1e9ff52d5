"""Default dates and tuning parameters. Every operator and job accepts overrides."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

# Default observation period: the start date, the last complete day and the prediction date.
PERIOD_START = date(2014, 11, 18)
LAST_DAY = date(2014, 12, 18)
TARGET_DAY = date(2014, 12, 19)

# Look-back windows start this many observed dates apart. A single window covers the last ten days.
WINDOW_STRIDE = 7
RECENT_START = date(2014, 12, 9)

# Time decay tiers as (last day, rate). Events after the last tier are not decayed.
DecayTiers = tuple[tuple[date, float], ...]
DECAY_TIERS: DecayTiers = ((date(2014, 11, 27), 0.9025), (date(2014, 12, 7), 0.95))

# The recommenders keep this many categories per user and require a score above LIFT times the
# user's mean. DEFAULT_MEAN_SCORE is the fallback for a missing mean category score.
TOP_CATEGORIES = 100
LIFT = 1.2
DEFAULT_MEAN_SCORE = 2.5
USER_BATCHES = 50

# Item-to-item recommendations return TOP_ITEMS items, chosen from ITEM_NEIGHBORS per purchase.
TOP_ITEMS = 10
ITEM_NEIGHBORS = 100


def decay_tiers_for(target_day: date) -> DecayTiers:
    """Return the default decay tiers, shifted by the offset from `TARGET_DAY` to `target_day`."""
    return tuple(
        (last_day + (target_day - TARGET_DAY), rate) for last_day, rate in DECAY_TIERS
    )


@dataclass(frozen=True)
class FeatureOptions:
    """Options for time-based features and missing values in the feature tables.

    Attributes:
        as_of: Reference date for recency. Later events have negative recency.
        slot: Time granularity used to count active periods.
        purchase: Which purchase is used to compute purchase recency.
        missing: Sentinel for an undefined ratio or buyer count. `None` produces nulls, and also
            makes the purchase recency of a non-buyer null instead of 0.
    """

    as_of: date = LAST_DAY
    slot: Literal["hour", "day"] = "hour"
    purchase: Literal["first", "last"] = "first"
    missing: int | None = -1

    def __post_init__(self) -> None:
        if self.slot not in ("hour", "day"):
            raise ValueError(f"slot must be 'hour' or 'day', not {self.slot!r}")
        if self.purchase not in ("first", "last"):
            raise ValueError(
                f"purchase must be 'first' or 'last', not {self.purchase!r}"
            )


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for alternating least squares (ALS).

    With `implicit`, affinity is treated as implicit feedback rather than an explicit rating: the
    confidence that the user likes the product is 1 + affinity.

    Users are partitioned into `blocks` tasks; aim for at most ten million ratings per block. Random
    initialization depends on the block count as well as the seed, so changing it changes the model.
    Products use at least as many tasks.
    """

    rank: int = 10
    iterations: int = 10
    regularization: float = 0.01
    implicit: bool = False
    seed: int = 20141219
    blocks: int = 4

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularization, self.blocks) <= 0:
            raise ValueError(
                "rank, iterations, regularization and blocks must be positive"
            )


DEFAULT_FEATURES = FeatureOptions()
DEFAULT_ALS = AlsSettings()
