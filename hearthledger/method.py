"""Methodology settings for the analysis. Pass a custom `Method` to override the defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field

RURAL, URBAN = 1, 2
SECTOR_LABELS = {RURAL: "Rural", URBAN: "Urban"}

# Questionnaire code for each visit: food, consumables and services, durables.
QUESTIONNAIRES = {1: "F", 2: "C", 3: "D"}

# Questionnaire sections that record spending.
SECTIONS = range(5, 15)

# Fallback for sectors with no configured cap percentile.
DEFAULT_CAP_PERCENTILE = 0.99

CapPercentiles = float | Mapping[int, float]


@dataclass(frozen=True)
class RecallRules:
    """Rules for converting spend lines with annual or weekly recall periods to monthly values."""

    annual_sections: tuple[int, ...] = (13, 14)
    # Education, hospital care and consumer taxes: annual items within monthly sections.
    annual_items: tuple[int, ...] = (409, 419, 899)
    months_per_year: float = 12.0
    weekly_sections: tuple[int, ...] = ()
    weeks_per_month: float = 30 / 7


@dataclass(frozen=True)
class Category:
    """A spending category. A match on item code takes precedence over a match on section."""

    name: str
    share_column: str
    sections: tuple[int, ...] = ()
    items: tuple[int, ...] = ()


# The eight published categories, sorted alphabetically to match the share mart.
CATEGORIES = (
    Category(
        "Conveyance, Services, Entertainment & Rent", "conveyance_rent_share", (11,)
    ),
    Category("Durable Goods", "durable_goods_share", (13, 14)),
    Category(
        "Education & Institutional Medical", "education_medical_share", items=(409, 419)
    ),
    Category("Food, Beverages & Tobacco", "food_share", (5, 6, 7)),
    Category("Fuel & Light", "fuel_light_share", (8,)),
    Category("Household Consumables & Toiletries", "consumables_share", (9,)),
    Category("Misc. Goods, Services & Medical (Non-Hosp.)", "misc_share", (10,)),
    Category("Pan, Tobacco & Intoxicants", "pan_tobacco_share", (12,)),
)


@dataclass(frozen=True)
class Method:
    """Settings for recall periods, categories, outlier caps, classes and validation benchmarks."""

    recall: RecallRules = RecallRules()
    categories: tuple[Category, ...] = CATEGORIES
    # The urban sample over-represents wealthy households, so it is capped at a lower percentile.
    cap_percentiles: CapPercentiles = field(
        default_factory=lambda: {RURAL: 0.99, URBAN: 0.90}
    )
    classes: int = 5
    # Published monthly per-capita expenditure, in rupees.
    benchmarks: Mapping[int, float] = field(
        default_factory=lambda: {RURAL: 3773, URBAN: 6459}
    )
    tolerance_pct: float = 5.0
    # Optional sector filter. Caps and classes are per sector, so that sector's rows are unaffected.
    sector: int | None = None

    def __post_init__(self) -> None:
        caps = self.cap_percentiles
        for percentile in caps.values() if isinstance(caps, Mapping) else [caps]:
            if not 0 <= percentile <= 1:
                raise ValueError(
                    f"A cap percentile must lie between 0 and 1, not {percentile}"
                )
        if self.classes < 1:
            raise ValueError(f"There must be at least one class, not {self.classes}")


STANDARD = Method()
