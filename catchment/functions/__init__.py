"""Column expressions built from Spark's native functions."""

from catchment.functions.geo import EARTH_RADIUS_M, circle_area_km2, ecef, haversine_m
from catchment.functions.numbers import (parse_currency, parse_decimal, parse_grouped_number,
                                         parse_whole_number, price_tier)
from catchment.functions.text import (absolute_url, first_token, name_key, null_if_equals, replace_hyphens,
                                      require_comma, strip_markers, strip_space, token_from_end)

__all__ = [
    "EARTH_RADIUS_M", "circle_area_km2", "ecef", "haversine_m",
    "parse_currency", "parse_decimal", "parse_grouped_number", "parse_whole_number", "price_tier",
    "absolute_url", "first_token", "name_key", "null_if_equals", "replace_hyphens", "require_comma",
    "strip_markers", "strip_space", "token_from_end",
]
