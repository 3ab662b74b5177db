"""Code descriptions and calendar labels used by the dimensions and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type code -> description; any other code, or NULL, is "Other".
PAYMENT_TYPE_LABELS = {
    0: "Flex fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate code -> description; any other code (such as 99), or NULL, is "Other".
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Meter vendor code -> description; any other code, or NULL, is "Other".
VENDOR_LABELS = {
    1: "Creative Mobile Technologies",
    2: "VeriFone",
}

OTHER_LABEL = "Other"

# Periods of the day by pickup hour: Night 0-5, Morning 6-11, Afternoon 12-16,
# Evening 17-20, Late Evening 21-23.
DAY_PERIODS = [
    (0, 5, "Night"),
    (6, 11, "Morning"),
    (12, 16, "Afternoon"),
    (17, 20, "Evening"),
    (21, 23, "Late Evening"),
]

# Morning and evening commute hours.
PEAK_COMMUTE_HOURS = [7, 8, 9, 16, 17, 18]

# Meteorological seasons by month number.
SEASONS = [
    ((12, 1, 2), "Winter"),
    ((3, 4, 5), "Spring"),
    ((6, 7, 8), "Summer"),
    ((9, 10, 11), "Fall"),
]

# Trip-distance bands in miles: lower bound inclusive, upper bound exclusive.
DISTANCE_BANDS = [
    (None, 1.0, "< 1 mile"),
    (1.0, 3.0, "1-3 miles"),
    (3.0, 5.0, "3-5 miles"),
    (5.0, 10.0, "5-10 miles"),
    (10.0, None, "10+ miles"),
]

# Lookup values that mean "unmapped"; both fold into "Unknown".
UNMAPPED_TEXTS = ["Unknown", "N/A"]
UNKNOWN_LABEL = "Unknown"


def code_label(code: Column, labels: dict[int, str], default: str = OTHER_LABEL) -> Column:
    """Describe an integer code by a fixed table; other codes and NULL get ``default``."""
    expr = None
    for value, text in labels.items():
        expr = F.when(code == value, text) if expr is None else expr.when(code == value, text)
    return expr.otherwise(default)


def fold_unmapped(text: Column) -> Column:
    """``Unknown`` and ``N/A`` become ``Unknown``; other values (and NULL) are unchanged."""
    return F.when(text.isin(*UNMAPPED_TEXTS), F.lit(UNKNOWN_LABEL)).otherwise(text)


def day_period(hour: Column) -> Column:
    expr = None
    for lo, hi, name in DAY_PERIODS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def season(month: Column) -> Column:
    expr = None
    for months, name in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def distance_band(distance: Column) -> Column:
    expr = None
    for lo, hi, name in DISTANCE_BANDS:
        if lo is None:
            cond = distance < hi
        elif hi is None:
            cond = distance >= lo
        else:
            cond = (distance >= lo) & (distance < hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def distance_band_order(distance_bucket: Column) -> Column:
    """Sort position of a band label: its lower bound, ``< 1 mile`` first."""
    expr = None
    for i, (_, _, name) in enumerate(DISTANCE_BANDS):
        expr = F.when(distance_bucket == name, i) if expr is None else expr.when(distance_bucket == name, i)
    return expr
