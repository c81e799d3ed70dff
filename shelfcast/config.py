"""Defaults shared by the operators: weather fallbacks, keyword rules, model settings.

Every constant here is a parameter default; operators accept overrides so a
deployment can swap the calendar, the keyword rules or the model settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Weather used when a day, region or forecast is missing: max and min
# temperature in degrees Celsius and rain in millimetres.
DEFAULT_TEMP_MAX = 28.0
DEFAULT_TEMP_MIN = 22.0
DEFAULT_RAIN_MM = 0.0

# Store-local wall time is UTC+8.
LOCAL_UTC_OFFSET_HOURS = 8

# Region used at scoring time for stores that have no region mapping.
DEFAULT_SCORING_REGION = "river_delta"

# Product-type keyword rules: flag name -> substrings of the product name.
# Training and scoring use different lists; the scoring list is the
# training list without a few late additions.
TRAINING_KEYWORDS: dict[str, tuple[str, ...]] = {
    "is_drink": ("水", "飲料", "茶", "涼茶", "可爾必思", "汽水"),
    "is_beer": ("啤酒",),
    "is_liquor": ("威士忌", "燒酒", "高粱", "清露", "蒙面"),
    "is_food": ("麵", "一條根", "鮪魚", "鯖魚"),
}
SCORING_KEYWORDS: dict[str, tuple[str, ...]] = {
    "is_drink": ("水", "飲料", "茶", "涼茶"),
    "is_beer": ("啤酒",),
    "is_liquor": ("威士忌", "燒酒", "高粱", "清露"),
    "is_food": ("麵", "一條根", "鮪魚"),
}

# Model features, in the fixed order the model is trained and scored with.
FEATURES: tuple[str, ...] = (
    "temp_max", "temp_min", "rain_mm", "month", "day_of_week", "is_month_end",
    "is_summer", "is_winter", "quarter", "is_holiday", "is_pre_holiday",
    "days_to_holiday", "holiday_length", "is_drink", "is_beer", "is_liquor",
    "is_food", "hist_avg_90d", "hist_avg_180d",
)
LABEL = "qty"

# History windows: (lines, minimum lines) for the two lagged means, and the
# number of most recent lines used at scoring time.
HIST_SHORT = (90, 3)
HIST_LONG = (180, 5)
RECENT_LINES = 10

# Holiday look-ahead: pre-holiday window and the cap of days_to_holiday.
PRE_HOLIDAY_DAYS = 3
HOLIDAY_HORIZON = 7


@dataclass(frozen=True)
class ModelSettings:
    """Boosted-tree settings of the daily model.

    ``learning_rate`` is the shrinkage applied to each tree after the first,
    fitted to the plain residual.
    """

    rounds: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_child_weight: int = 3
    seed: int = 42
    max_bins: int = 64
    holdout_fraction: float = 0.15
    features: tuple[str, ...] = field(default=FEATURES)
    #: Features that are text; their values have no order, and a missing one is a value of its own.
    categories: tuple[str, ...] = ()


DEFAULT_MODEL = ModelSettings()
