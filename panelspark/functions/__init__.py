"""Column expressions used by every job: text cleaning, number parsing, classifiers."""

from panelspark.functions.classify import (
    crop_from_column_name,
    crop_from_keywords,
    is_national,
    trait_bucket,
)
from panelspark.functions.numbers import (
    coerce_number,
    coerce_year,
    erosion_year,
    erosion_year_number,
    in_period,
    parse_grammar,
    parse_reported_number,
    reported_digits,
    whole_int,
)
from panelspark.functions.text import (
    clean_state,
    collapse_ws,
    na_to_null,
    normalize_label,
    strip_ws,
    title_case,
)

__all__ = [
    "clean_state", "coerce_number", "collapse_ws", "parse_grammar", "reported_digits", "whole_int", "coerce_year", "crop_from_column_name",
    "crop_from_keywords", "erosion_year", "erosion_year_number", "in_period",
    "is_national", "na_to_null", "normalize_label", "parse_reported_number",
    "strip_ws", "title_case", "trait_bucket",
]
