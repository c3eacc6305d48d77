"""Default feature display names, used when no feature catalog is provided."""

from __future__ import annotations

from collections.abc import Sequence

from panelrisk.models.explanation import FeatureCatalog
from panelrisk.plans.features import FEATURES

# Labels for measures with cryptic column names, and a display template for each statistic.
_MEASURE_LABELS = {
    "f2d01": "tuition income",
    "f2d16": "revenue",
    "f2a02": "assets",
    "f2a03": "liabilities",
    "endowment_eoy": "endowment",
    "reported_field_count": "completeness of filings",
}
_STATISTIC_TEMPLATES = {
    "": "{}",
    "last": "latest {}",
    "mean3": "{}, three-year average",
    "slope": "{}, yearly trend",
    "pct3": "{}, three-year change",
    "log": "scale of {}",
}


def get_feature_display_name(feature: str) -> str:
    """Return a feature's display name, e.g. 'revenue, three-year change' for ``f2d16__pct3``."""
    if feature.startswith("log_"):
        measure = feature.removeprefix("log_")
        statistic = "log"
    else:
        measure, _, statistic = feature.partition("__")
    return _STATISTIC_TEMPLATES[statistic].format(
        _MEASURE_LABELS.get(measure, measure.replace("_", " "))
    )


def catalog_of(features: Sequence[str]) -> FeatureCatalog:
    """Build a catalog with display names for the study's features and raw names for any others."""
    display_names = [
        get_feature_display_name(name) if name in FEATURES else name
        for name in features
    ]
    return FeatureCatalog(display_names, range(len(features)))


DEFAULT_CATALOG = catalog_of(FEATURES)
