"""Column expressions shared by the operators."""

from cartwise.functions.cleaning import (
    ADDON_CATEGORIES,
    CATEGORIES,
    clean_text,
    known_category,
    known_veg_flag,
    category_or_empty,
    veg_preference_or_mixed,
)
from cartwise.functions.draws import keyed_uniform
from cartwise.functions.timefn import epoch_micros, hour_of_day, weekday_monday0

__all__ = [
    "ADDON_CATEGORIES",
    "CATEGORIES",
    "clean_text",
    "known_category",
    "known_veg_flag",
    "category_or_empty",
    "veg_preference_or_mixed",
    "keyed_uniform",
    "epoch_micros",
    "hour_of_day",
    "weekday_monday0",
]
