"""Normalisation of the raw extract's codes and labels.

Raw extracts spell the same value several ways (' IND', 'ind', 'Female ', 'MALE',
'18 +', '5–19'). These expressions map them to one canonical form so that
validation, deduplication and revision tracking agree on what a cell is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical sex labels of the extract (trimmed, lower case) and the Gender they become.
SEX_TO_GENDER = {"female": "Female", "male": "Male", "both sexes": "Both"}

# Canonical age codes of the extract (no white space, ASCII hyphen) and the age_group they become.
AGE_TO_GROUP = {"18+": "Adult", "5-19": "Child"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Without white space of any kind at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_code(loc_code: Column | str) -> Column:
    """Location code without surrounding white space and upper-cased."""
    return F.upper(strip_space(loc_code))


def normalize_sex(sex: Column | str) -> Column:
    """Sex label trimmed and lower-cased; NULL stays NULL."""
    return F.lower(strip_space(sex))


def normalize_age(age_code: Column | str) -> Column:
    """Age code without white space of any kind, and with an en dash read as a hyphen."""
    return F.translate(F.regexp_replace(_col(age_code), r"(?U)\s+", ""), "–", "-")


def _mapping(c: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for key, label in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def gender_label(sex: Column | str) -> Column:
    """Gender (Female, Male, Both) of a raw sex label, or NULL when it is not recognised."""
    return _mapping(normalize_sex(sex), SEX_TO_GENDER)


def age_group_label(age_code: Column | str) -> Column:
    """age_group (Adult, Child) of a raw age code, or NULL when it is not recognised."""
    return _mapping(normalize_age(age_code), AGE_TO_GROUP)
