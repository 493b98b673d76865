"""Business rules and the reporting date, passed to jobs as a single ``Settings`` object."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal
from typing import Any

Amount = int | Decimal


@dataclass(frozen=True)
class WinnerRules:
    """Winner thresholds. Level N starts at the Nth spend floor and pays the Nth bonus."""

    spend_floors: Sequence[Amount] = (1000, 5000, 20000)
    bonuses: Sequence[int] = (25, 50, 150)
    min_roas: Amount = Decimal("1.6")
    min_monthly_spend: Amount = 100

    def __post_init__(self) -> None:
        if not self.spend_floors or len(self.spend_floors) != len(self.bonuses):
            raise ValueError("each winner level needs one spend floor and one bonus")
        if self.spend_floors[0] <= 0 or list(self.spend_floors) != sorted(
            set(self.spend_floors)
        ):
            raise ValueError(
                "spend floors must be positive and rise from level to level"
            )

    @property
    def levels(self) -> range:
        return range(1, len(self.spend_floors) + 1)


@dataclass(frozen=True)
class SelectionCriteria:
    """Inclusive thresholds for the five selection criteria, independent of winner levels."""

    min_ctr: Amount = Decimal("0.02")
    min_roas: Amount = 2
    max_cpa: Amount = 25
    min_spend: Amount = 1000
    min_purchases: int = 50


@dataclass(frozen=True)
class NamingConvention:
    """An ad naming convention: delimiter, token position per field and creative type pattern."""

    delimiter: str
    positions: Mapping[str, int]
    creative_type: str

    @property
    def min_tokens(self) -> int:
        return max(self.positions.values()) + 1


# The advertiser's two naming conventions. Token positions are zero-based.
NEW_CONVENTION = NamingConvention(
    delimiter=" - ",
    positions={
        "brief_number": 0,
        "hook": 1,
        "parent_brief_id": 3,
        "angle": 4,
        "copywriter": 6,
        "week_tag": 9,
        "awareness": 10,
    },
    creative_type="(Mini A|B|V|MF|L)",
)
OLD_CONVENTION = NamingConvention(
    delimiter="_",
    positions={
        "brief_number": 0,
        "subangle": 3,
        "angle": 5,
        "creativestrategist": 5,
        "copywriter": 6,
        "actor": 8,
        "script": 9,
        "mechanism": 10,
        "scrollstopper_3sec_vid_id": 11,
        "hook_text_3secs_id": 12,
        "rootcause": 13,
    },
    creative_type="(F|G|D|E|X)",
)


@dataclass(frozen=True)
class NamingRules:
    """Rules for parsing attributes from an ad name.

    Tag patterns are Java regular expressions whose first capture group is the tag. They ignore
    ASCII case and use the leftmost match, even inside a word. ``strategists`` maps a code found
    anywhere in the name to a label; earlier entries take precedence.
    """

    new_name: str = r"\AB[0-9]{3}"
    new: NamingConvention = NEW_CONVENTION
    old: NamingConvention = OLD_CONVENTION
    iteration: str = r"(?:\A|[ \t\r\n\f-])(IT|NN)(?:[ \t\r\n\f-]|\z)"
    default_iteration: str = "NN"
    editor: str = "(B|A|L|O|H)"
    product: str = "(IO|THS)"
    launch_week: str = r"WK[ \t\r\n\f]?([0-9]+)"
    strategists: Mapping[str, str] = field(
        default_factory=lambda: {
            "lc": "strategist_1",
            "addo": "strategist_2",
            "cppn": "strategist_3",
            "jkk": "strategist_2",
        }
    )


@dataclass(frozen=True)
class Conversion:
    """Action types that give a conversion's count (by priority) and its value (by list order)."""

    count_types: Sequence[str]
    value_types: Sequence[str]


# The ad platform's action types for an initiated checkout, in priority order.
CHECKOUT_TYPES = (
    "omni_initiated_checkout",
    "offsite_conversion.fb_pixel_initiate_checkout",
    "initiations",
)


@dataclass(frozen=True)
class ActionRules:
    """The ad platform action types used to extract each metric.

    When ``cost_fallback`` is enabled, a missing conversion value defaults to the conversion count
    multiplied by its cost per action.
    """

    purchase: Conversion = Conversion(("purchase",), ("purchase", "omni_purchase"))
    checkout: Conversion = Conversion(CHECKOUT_TYPES, CHECKOUT_TYPES)
    cart: Conversion = Conversion(("add_to_cart",), ("omni_add_to_cart", "add_to_cart"))
    video_view: str = "video_view"
    video_complete: str = "video_p100_watched"
    play_time_divisor: int = 1000
    cost_fallback: bool = True


@dataclass(frozen=True)
class Platform:
    """Ad platform URL prefixes, used to build story URLs and identify the platform's own links."""

    story_prefix: str = "https://www.social.example/"
    link_prefixes: Sequence[str] = (
        "https://social.example",
        "https://www.social.example",
    )


@dataclass(frozen=True)
class Settings:
    """All business rules and the reporting date for a run.

    ``today`` is never read from the system clock, so reruns are deterministic. ``history_start``
    is the first date for which data is expected from the primary connector.
    """

    today: date = date(2025, 12, 31)
    history_start: date = date(2024, 10, 1)
    recent_days: int = 14
    winners: WinnerRules = WinnerRules()
    criteria: SelectionCriteria = SelectionCriteria()
    naming: NamingRules = NamingRules()
    actions: ActionRules = ActionRules()
    platform: Platform = Platform()

    @property
    def month_start(self) -> date:
        return self.today.replace(day=1)

    @property
    def recent_start(self) -> date:
        """Start date of the ``recent_days`` lookback window ending on ``today``, inclusive."""
        return self.today - timedelta(days=self.recent_days - 1)

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with nested overrides, such as ``{"winners": {"min_roas": 2}}``."""
        return _apply_overrides(self, overrides)


def _apply_overrides(config: Any, overrides: Mapping[str, Any]) -> Any:
    values = {}
    for name, value in overrides.items():
        current = getattr(config, name, None)
        values[name] = (
            _apply_overrides(current, value)
            if dataclasses.is_dataclass(current)
            else value
        )
    return dataclasses.replace(config, **values)


DEFAULTS = Settings()
