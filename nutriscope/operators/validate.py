"""Validation rules of the raw estimate extracts and the cell each row belongs to.

A cell is one published estimate slot: (location code, period, sex, age). The raw
spelling of each part varies, so the cell uses normalised forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriscope.functions.codes import (
    AGE_TO_GROUP,
    SEX_TO_GENDER,
    age_group_label,
    gender_label,
    normalize_age,
    normalize_code,
    normalize_sex,
)

# Periods accepted as plausible years of an estimate.
PERIOD_RANGE = (1900, 2100)
# Accepted range of a prevalence value, in percent.
VALUE_RANGE = (0.0, 100.0)

# Rules that make a row unusable: it cannot be placed in a cell.
VALIDITY_RULES = ("sex_unknown", "age_unknown", "period_invalid")
# Further rules about the measured values; rows breaking only these are still prepared.
VALUE_RULES = ("value_missing", "value_out_of_range", "bounds_missing", "bounds_reversed")


def rule_checks() -> dict[str, Column]:
    """Each rule's name and the condition under which a raw row breaks it."""
    sex = normalize_sex("sex")
    age = normalize_age("age_code")
    period, value, low, high = F.col("period"), F.col("value"), F.col("low"), F.col("high")
    return {
        "sex_unknown": sex.isNull() | ~sex.isin(*SEX_TO_GENDER),
        "age_unknown": age.isNull() | ~age.isin(*AGE_TO_GROUP),
        "period_invalid": period.isNull() | (period < PERIOD_RANGE[0]) | (period > PERIOD_RANGE[1]),
        "value_missing": value.isNull(),
        "value_out_of_range": (value < VALUE_RANGE[0]) | (value > VALUE_RANGE[1]),
        "bounds_missing": value.isNotNull() & (low.isNull() | high.isNull()),
        "bounds_reversed": low > high,
    }


def breaks_any(rules: tuple[str, ...]) -> Column:
    """True when a row breaks at least one of ``rules`` (a plain boolean expression)."""
    checks = rule_checks()
    cond = F.lit(False)
    for r in rules:
        cond = cond | F.coalesce(checks[r], F.lit(False))
    return cond


def rule_reasons(rules: tuple[str, ...]) -> Column:
    """Array holding the name of each of ``rules`` a row breaks and NULL for the others.

    Callers explode it and drop the NULLs, which avoids a per-row higher-order filter.
    """
    checks = rule_checks()
    return F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in rules])


def is_valid() -> Column:
    """True when a row can be placed in a cell (it breaks no validity rule)."""
    return ~breaks_any(VALIDITY_RULES)


def with_cell(raw: DataFrame) -> DataFrame:
    """Add the cell columns: code, Gender and age_group (NULL when unrecognised)."""
    return raw.withColumns(
        {
            "code": normalize_code("loc_code"),
            "Gender": gender_label("sex"),
            "age_group": age_group_label("age_code"),
        }
    )


def with_raw_cell(raw: DataFrame, source: str) -> DataFrame:
    """Add the raw cell as spelled-out normalised text, valid or not.

    ``source`` names the table; sex stays NULL when it is NULL, so it is a value of
    its own.
    """
    return raw.withColumns(
        {
            "source": F.lit(source),
            "cell_code": normalize_code("loc_code"),
            "cell_sex": normalize_sex("sex"),
            "cell_age": normalize_age("age_code"),
        }
    )
