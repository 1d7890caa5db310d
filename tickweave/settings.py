"""Settings for the market signals, with their defaults. Each settings class is validated on construction."""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass
from datetime import date, timedelta


class SettingsError(ValueError):
    """A setting is missing or invalid. Raised before any data is read or written."""


def require_settings(component: str, **values: object) -> None:
    """Raise `SettingsError` listing all unset or blank settings, if there are any."""
    missing = [
        name
        for name, value in values.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise SettingsError(f"missing settings for {component}: {', '.join(missing)}")


def validate_date_range(start_date: date | None, end_date: date | None) -> None:
    """Raise `SettingsError` if the start date is after the end date. Both bounds are inclusive and optional."""
    if start_date and end_date and start_date > end_date:
        raise SettingsError("the first day must not be after the last")


def split_list(text: str) -> list[str]:
    """Split a comma-separated setting into distinct, trimmed, non-empty entries."""
    return list(dict.fromkeys(filter(None, map(str.strip, text.split(",")))))


@dataclass(frozen=True)
class Topics:
    """Names of the three feed topics and of the alerts topic."""

    trades: str = "trades_topic"
    news: str = "news_topic"
    macro: str = "fred_topic"
    alerts: str = "alerts_topic"

    def __post_init__(self) -> None:
        require_settings("the topics", **asdict(self))
        if len(set(astuple(self))) < len(astuple(self)):
            raise SettingsError("every topic needs a name of its own")


@dataclass(frozen=True)
class WindowDurations:
    """Window durations for price bars, news sentiment and macro snapshots. Windows are aligned to the epoch."""

    bar: timedelta = timedelta(minutes=1)
    news: timedelta = timedelta(minutes=5)
    macro: timedelta = timedelta(days=1)

    def __post_init__(self) -> None:
        if min(astuple(self)) <= timedelta(0):
            raise SettingsError("window widths must be positive")


@dataclass(frozen=True)
class AllowedLateness:
    """Watermark delays: how far a streaming record may lag its feed's latest event time and still be processed."""

    trades: timedelta = timedelta(minutes=2)
    news: timedelta = timedelta(minutes=10)
    macro: timedelta = timedelta(days=1)

    def __post_init__(self) -> None:
        if min(astuple(self)) < timedelta(0):
            raise SettingsError("lateness must not be negative")


@dataclass(frozen=True)
class AlertRule:
    """Alert thresholds. A bar triggers an alert if its volatility or absolute news sentiment reaches its threshold."""

    volatility: float = 0.015
    sentiment: float = 2.0

    def __post_init__(self) -> None:
        if not (self.volatility >= 0 and self.sentiment >= 0):
            raise SettingsError("alert thresholds must be numbers of at least zero")


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms that raise or lower an article's sentiment score."""

    # Default word lists for keyword-based sentiment scoring.
    positive: tuple[str, ...] = (
        "gain",
        "gains",
        "rally",
        "bull",
        "surge",
        "up",
        "record",
        "approve",
    )
    negative: tuple[str, ...] = (
        "loss",
        "losses",
        "bear",
        "drop",
        "down",
        "crash",
        "selloff",
        "risk",
    )

    def __post_init__(self) -> None:
        terms = (*self.positive, *self.negative)
        if not terms or len(set(terms)) < len(terms):
            raise SettingsError(
                "a lexicon needs at least one term, and each term only once"
            )
        if not all(term and term == term.lower() for term in terms):
            raise SettingsError("lexicon terms must be non-empty and in lower case")

    @property
    def polarities(self) -> dict[str, int]:
        """Map each positive term to 1 and each negative term to -1."""
        return {**dict.fromkeys(self.positive, 1), **dict.fromkeys(self.negative, -1)}
