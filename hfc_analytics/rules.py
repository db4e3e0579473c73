"""Business rules for modem impairment, node health scoring and channel group congestion."""

from dataclasses import dataclass
from datetime import timedelta

# Utilization, in percent, above which a sample or an hour is congested.
CONGESTION_THRESHOLD = 80.0

# Lookback window of the 15-minute poll, measured from the latest sample.
POLL_WINDOW = timedelta(minutes=14)

# The partial_service value of a modem whose channels are all operational.
FULL_SERVICE = "none(0)"

# Width, in Hz, of the single-carrier downstream channels counted in capacity reports.
SINGLE_CARRIER_WIDTH = 6_000_000


@dataclass(frozen=True)
class HealthRules:
    """Thresholds and weights of the node health score. A value equal to a threshold does not breach it."""

    # Uncorrectable (CER) and correctable (CCER) codeword error ratios, in percent.
    critical_cer: float = 1.0
    critical_ccer: float = 50.0
    warning_cer: float = 0.25
    warning_ccer: float = 5.0

    # A modem bonds at most eight upstream channels, so a MAC address with more readings in a day is cloned.
    max_daily_readings: int = 8
    max_daily_resets: int = 3

    # Maximum score penalties for a node's critical share, warning share and number of impaired modems.
    critical_weight: float = 45.0
    warning_weight: float = 25.0
    size_weight: float = 30.0


DEFAULT_RULES = HealthRules()
