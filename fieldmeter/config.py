"""Default rules and run settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType
from typing import NamedTuple
from zoneinfo import ZoneInfo


class Calibration(NamedTuple):
    """Coefficients of the linear calibration ``value * multiplier + offset``."""

    multiplier: float
    offset: float


class Range(NamedTuple):
    """Inclusive bounds. ``None`` leaves that side unbounded."""

    lo: float | None
    hi: float | None


# Factory calibration per reading type. Types that are not listed keep their raw value.
DEFAULT_CALIBRATION = MappingProxyType(
    {
        "temperature": Calibration(1.02, -0.3),
        "humidity": Calibration(0.99, 0.5),
    }
)

# Expected calibrated values per reading type. A reading outside its range is flagged as anomalous.
ANOMALY_RANGES = MappingProxyType(
    {
        "temperature": Range(-40.0, 85.0),
        "humidity": Range(0.0, 100.0),
        "soil_moisture": Range(0.0, 100.0),
        "light": Range(0.0, 200000.0),
    }
)

# Valid raw value ranges for the quality report: per reading type, plus a global range for all types.
REPORT_RANGES = MappingProxyType(
    {
        "temperature": Range(-40.0, 85.0),
        "humidity": Range(0.0, 100.0),
    }
)
PLAUSIBLE_VALUE_RANGE = Range(-1000.0, 1000.0)

# Battery charge in percent.
VALID_BATTERY_RANGE = Range(0.0, 100.0)

UTC = "UTC"
OUTPUT_TIMEZONE = "Asia/Kolkata"
Z_THRESHOLD = 3.0
ROLLING_WINDOW_ROWS = 7
TEST_FRACTION = 0.2
SEED = 42


@dataclass(frozen=True)
class Settings:
    """Configurable settings for a run. Custom rules replace the defaults entirely."""

    calibration: Mapping[str, Calibration] = field(
        default_factory=lambda: DEFAULT_CALIBRATION
    )
    flag_ranges: Mapping[str, Range] = field(default_factory=lambda: ANOMALY_RANGES)
    z_threshold: float = Z_THRESHOLD
    input_zone: str = UTC
    output_zone: str = OUTPUT_TIMEZONE
    test_fraction: float = TEST_FRACTION
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.z_threshold <= 0:
            raise ValueError(f"z_threshold must be positive, not {self.z_threshold}")
        if not 0 <= self.test_fraction <= 1:
            raise ValueError(
                f"test_fraction must lie between 0 and 1, not {self.test_fraction}"
            )
        # Fail fast on an invalid time zone rather than partway through a long job.
        ZoneInfo(self.input_zone)
        ZoneInfo(self.output_zone)

    @classmethod
    def from_dict(cls, options: Mapping) -> "Settings":
        """Build settings from parsed JSON, where each rule is an object keyed by field name."""
        options = dict(options)
        for name, rule_cls in (("calibration", Calibration), ("flag_ranges", Range)):
            if name in options:
                options[name] = {
                    reading_type: rule_cls(**fields)
                    for reading_type, fields in options[name].items()
                }
        return cls(**options)


DEFAULT_SETTINGS = Settings()
