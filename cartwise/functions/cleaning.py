"""Normalisation of the free-text labels in the raw feeds.

Raw labels differ in case and surrounding white space; every query compares
them trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Menu categories, in the cart order assumed when a basket is replayed
# (main first, then side, drink, dessert).
CATEGORIES = ("main", "side", "drink", "dessert")
# The categories an order can add on top of its mains.
ADDON_CATEGORIES = ("side", "drink", "dessert")
# Recognised values of a menu item's veg flag and of a diner's preference.
VEG_FLAGS = ("veg", "non-veg")
VEG_PREFERENCES = ("veg", "non-veg", "mixed")


def clean_text(col: Column | str) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def known_category(col: Column | str) -> Column:
    """The cleaned category when it is main, side, drink or dessert, else null."""
    c = clean_text(col)
    return F.when(c.isin(*CATEGORIES), c)


def category_or_empty(col: Column | str) -> Column:
    """The cleaned category, or the empty string when unknown or null."""
    return F.coalesce(known_category(col), F.lit(""))


def known_veg_flag(col: Column | str) -> Column:
    """The cleaned veg flag when it is veg or non-veg, else null."""
    c = clean_text(col)
    return F.when(c.isin(*VEG_FLAGS), c)


def veg_preference_or_mixed(col: Column | str) -> Column:
    """A diner's cleaned veg preference; anything unrecognised reads mixed."""
    c = clean_text(col)
    return F.coalesce(F.when(c.isin(*VEG_PREFERENCES), c), F.lit("mixed"))


def category_priority(col: Column | str, order=CATEGORIES) -> Column:
    """Zero-based position of a cleaned category in ``order``; null when absent."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, name in enumerate(order):
        expr = (F.when(c == name, F.lit(i)) if expr is None
                else expr.when(c == name, F.lit(i)))
    return expr


def preference_match(preference: Column | str, item_flag: Column | str) -> Column:
    """1 when an item suits a diner: a mixed diner, or a veg (non-veg) diner with a
    veg (non-veg) item; 0 otherwise, including an item without a known flag."""
    pref = F.col(preference) if isinstance(preference, str) else preference
    item = F.col(item_flag) if isinstance(item_flag, str) else item_flag
    match = ((pref == "mixed") | ((pref == "veg") & (item == "veg"))
             | ((pref == "non-veg") & (item == "non-veg")))
    return F.coalesce(match, F.lit(False)).cast("int")
