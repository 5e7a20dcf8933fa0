"""Periods, thresholds and code maps.

The pipeline compares two school years. A :class:`Period` holds every date the
feature builder needs, so the same code builds the labelled training table for one
year and the unlabelled scoring table for the next.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Window:
    """A closed date range: both ``start`` and ``end`` are included."""

    start: date
    end: date


@dataclass(frozen=True)
class Period:
    """Dates and rules of one snapshot period.

    ``outcome`` is the next period's window used for the did-not-return label; a
    scoring period has none. ``tenure_cutoff`` derives tenure from the first day at
    the network; ``None`` reads the stored tenure instead.
    """

    name: str
    snapshot: date
    attendance: Window
    outlier_year: int
    reprimands: Window
    suspensions: Window
    outcome: Window | None = None
    tenure_cutoff: date | None = None
    min_present_days: int = 5


# First school year: trained on, with the label taken from the second year.
TRAIN_PERIOD = Period(
    name="train",
    snapshot=date(2022, 6, 8),
    attendance=Window(date(2021, 8, 3), date(2022, 6, 8)),
    outlier_year=2022,
    reprimands=Window(date(2021, 8, 3), date(2022, 6, 8)),
    suspensions=Window(date(2021, 8, 3), date(2022, 6, 8)),
    outcome=Window(date(2022, 8, 3), date(2023, 6, 8)),
    tenure_cutoff=date(2021, 6, 22),
)

# Second school year: scored. Reprimands are counted over the first year's
# window, as the published extract does; suspensions over this year's.
SCORE_PERIOD = Period(
    name="score",
    snapshot=date(2023, 6, 6),
    attendance=Window(date(2022, 8, 3), date(2023, 6, 6)),
    outlier_year=2023,
    reprimands=Window(date(2021, 8, 3), date(2022, 6, 8)),
    suspensions=Window(date(2022, 8, 3), date(2023, 6, 6)),
)

# The second year with its outcome, for checking the published risks and for training again.
SECOND_YEAR = Window(date(2022, 8, 3), date(2023, 6, 6))
SECOND_OUTCOME = Window(date(2023, 8, 3), date(2024, 6, 6))
RETRAIN_PERIOD = Period(
    name="retrain",
    snapshot=date(2023, 6, 6),
    attendance=SECOND_YEAR,
    outlier_year=2023,
    reprimands=SECOND_YEAR,
    suspensions=SECOND_YEAR,
    outcome=SECOND_OUTCOME,
)


# Attendance status codes, compared as exact text.
PRESENT = "P"
TARDY = "T"
ABSENT = "A"
NOT_APPLICABLE = "N/A"
# Text values of the excused flag that count an absence as unexcused / excused.
UNEXCUSED_TEXT = "False"
EXCUSED_TEXT = "True"

# Incident categories: kind prefixes, case-sensitive, untrimmed.
REPRIMAND_PREFIX = "REPRIMAND"
SUSPENSION_PREFIX = "SUSPENSION"

# Site code mergers applied to the current site: the annex joins its main site.
SITE_MERGERS: dict[str, str] = {"SC-AL2": "SC-AL"}

# Bare next-site codes in movement rows get this prefix when the result is a site.
SITE_CODE_PREFIX = "SC-"

# Placement form statuses that mark an empty placement, and the marker prefix.
MARKED_FORM_STATUSES: tuple[str, ...] = ("Never Logged In", "Not Returning", "Logged In", "Returning")
NO_SCHOOL_PREFIX = "No School - Marked "
LEAVING_PREFIX = "No School"

# Level ladder: each level's successor is the next entry.
LEVEL_LADDER: tuple[str, ...] = ("K", "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12", "G")
TERMINAL_LEVEL = "12"

# Commute bins: 600-second steps, right-closed, bins 1 to 6; bin 7 is above an hour
# and also the fallback for a missing, non-positive or absurd time.
COMMUTE_STEP_SECONDS = 600.0
COMMUTE_BINS = 6
COMMUTE_MAX_SECONDS = 1e9
COMMUTE_FALLBACK_BIN = 7
COMMUTE_LABELS: tuple[str, ...] = (
    "0-10 min",
    "10-20 min",
    "20-30 min",
    "30-40 min",
    "40-50 min",
    "50-60 min",
    ">60 min",
)

# Risk bands by strictly-greater cuts, highest first.
RISK_BANDS: tuple[tuple[float, str], ...] = (
    (0.8, ">80%"),
    (0.6, "60-80%"),
    (0.4, "40-60%"),
    (0.2, "20-40%"),
)
RISK_FLOOR_BAND = "0-20%"

# Area climate measure: one quarterly report, leaving out welfare checks.
AREA_REPORT = "2q-2023"
AREA_EXCLUDED_KIND = "Wellbeing Call"

# Label used for sites that are not present in both periods.
OTHER_SITE = "Other"


@dataclass(frozen=True)
class ModelSpec:
    """Columns of the hierarchical logistic model.

    ``raw`` predictors enter as they are, ``scaled`` ones as z-scores with the
    training mean and population SD; booleans become 0/1. ``group`` is the column
    whose partially pooled intercept is learned.
    """

    label: str = "attrited"
    raw: tuple[str, ...] = ("absent_rate",)
    scaled: tuple[str, ...] = ("reprimands", "suspensions")
    flags: tuple[str, ...] = ("language_support", "learning_support", "meal_support", "outlier")
    scaled_tail: tuple[str, ...] = ("commute_bin", "area_incidents")
    group: str = "site"
    model_group: str = "model_site"

    @property
    def predictors(self) -> tuple[str, ...]:
        """Predictor names in design order (the intercept comes first, unnamed)."""
        return self.raw + self.scaled + self.flags + self.scaled_tail

    @property
    def standardized(self) -> tuple[str, ...]:
        return self.scaled + self.scaled_tail

    def only(self, names: set[str]) -> ModelSpec:
        """The same model with no other predictors than ``names``."""
        parts = ("raw", "scaled", "flags", "scaled_tail")
        return replace(self, **{part: tuple(c for c in getattr(self, part) if c in names) for part in parts})


DEFAULT_SPEC = ModelSpec()


@dataclass(frozen=True)
class SamplerSettings:
    """How many posterior draws to produce and from which seed."""

    chains: int = 4
    draws: int = 1000
    seed: int = 0
