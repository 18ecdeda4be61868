"""Column names and default parameters shared by all jobs."""

from dataclasses import dataclass

from tailwatch.errors import ConfigError

# Nearly every table has one row per aircraft and calendar day.
KEY_COLUMNS = ["timeid", "aircraftid"]
KPI_COLUMNS = ["flighthours", "flightcycles", "delayedminutes"]
# Model features. Order matters: saved trees reference them by index.
FEATURE_COLUMNS = ["sensor_avg", *KPI_COLUMNS]

# ATA code of the navigation subsystem, which the sensor files measure.
NAVIGATION_SUBSYSTEM = "3453"
HORIZON_DAYS = 7


@dataclass(frozen=True)
class Target:
    """Prediction target: an interruption in any of `subsystems` within `horizon_days`.

    The horizon includes the current day, so seven days covers today and the next six days.
    """

    subsystems: tuple[str, ...] = (NAVIGATION_SUBSYSTEM,)
    horizon_days: int = HORIZON_DAYS

    def __post_init__(self):
        if isinstance(self.subsystems, str) or not self.subsystems:
            raise ConfigError("subsystems must be a non-empty tuple of codes")
        if self.horizon_days < 1:
            raise ConfigError("horizon_days must be at least 1")


@dataclass(frozen=True, order=True)
class TreeSettings:
    """Decision tree hyperparameters: maximum depth and minimum rows per child node."""

    max_depth: int = 4
    min_instances: int = 14


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for the train/test split, cross-validation and hyperparameter grid."""

    seed: int = 42
    train_share: float = 0.8
    folds: int = 3
    max_depths: tuple[int, ...] = (2, 3, 4)
    min_instances: tuple[int, ...] = (14, 17, 20)

    def __post_init__(self):
        if not 0 < self.train_share <= 1:
            raise ConfigError("train_share must be above 0 and at most 1")
        if self.folds < 2:
            raise ConfigError("cross-validation needs at least two folds")
        if not self.max_depths or not self.min_instances:
            raise ConfigError("max_depths and min_instances must each offer a choice")
