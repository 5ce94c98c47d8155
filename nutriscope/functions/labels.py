"""Level bands and their ordinal scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band cuts (Low below the first, Moderate below the second, else High), in percent.
OBESITY_CUTS = (25.0, 30.0)
MALNUTRITION_CUTS = (10.0, 20.0)

# Ordinal severity of each level label.
LEVEL_SCORES = {"Low": 1, "Moderate": 2, "High": 3}


def level_band(value: Column | str, cuts: tuple[float, float]) -> Column:
    """Band an estimate into Low / Moderate / High; a NULL estimate gives NULL."""
    v = F.col(value) if isinstance(value, str) else value
    low, high = cuts
    return (
        F.when(v < F.lit(low), F.lit("Low"))
        .when(v < F.lit(high), F.lit("Moderate"))
        .when(v.isNotNull(), F.lit("High"))
    )


def level_score(level: Column | str) -> Column:
    """Ordinal score of a level label: Low 1, Moderate 2, High 3, anything else NULL.

    Labels compare exactly, so 'high' or 'Other' have no score.
    """
    lv = F.col(level) if isinstance(level, str) else level
    expr = None
    for label, score in LEVEL_SCORES.items():
        cond = lv == F.lit(label)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr
