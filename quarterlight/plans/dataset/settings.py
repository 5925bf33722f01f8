"""Dataset configuration."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from quarterlight.errors import InvalidInputError
from quarterlight.market import EXCHANGES, PERIOD_TYPES


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for building the dataset.

    Reports are read from ``history_start`` onward and exported from ``first_report_date`` onward.

    A report is assumed to be public ``entry_lag_days`` after its report date. The position is opened on the first
    priced day on or after that date and held for ``horizon`` priced days. ``max_instruments`` limits a trial run to
    the first instruments in ticker order.
    """

    period_type: str = "quarterly"
    exchanges: Sequence[str] = tuple(EXCHANGES)
    history_start: date = date(2009, 1, 1)
    first_report_date: date = date(2010, 1, 1)
    entry_lag_days: int = 60
    horizon: int = 252
    min_market_cap: float = 1e10
    min_entry_price: float = 1.0
    max_instruments: int | None = None

    def __post_init__(self):
        if self.period_type not in PERIOD_TYPES:
            raise InvalidInputError(
                f"period_type must be one of {', '.join(PERIOD_TYPES)}"
            )
        if self.entry_lag_days < 0 or self.horizon < 1:
            raise InvalidInputError(
                "entry_lag_days must not be negative and horizon must be at least 1"
            )

    def as_json(self) -> str:
        """Serialize the settings to JSON for the stored dataset's metadata."""
        return json.dumps(asdict(self), default=str)
