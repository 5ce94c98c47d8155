"""Column expressions shared by the operators and analyses."""

from nutriscope.functions.labels import (
    MALNUTRITION_CUTS,
    OBESITY_CUTS,
    level_band,
    level_score,
)
from nutriscope.functions.codes import (
    age_group_label,
    gender_label,
    normalize_age,
    normalize_code,
    normalize_sex,
)
from nutriscope.functions.text import period_label, split_last

__all__ = [
    "MALNUTRITION_CUTS",
    "OBESITY_CUTS",
    "level_band",
    "level_score",
    "age_group_label",
    "gender_label",
    "normalize_age",
    "normalize_code",
    "normalize_sex",
    "period_label",
    "split_last",
]
