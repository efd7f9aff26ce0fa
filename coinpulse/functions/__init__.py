"""Column expressions: typed JSON fields, money text, labels and price arithmetic."""

from coinpulse.functions.arithmetic import (
    half_up,
    liquidity_ratio,
    price_change_pct,
    price_diff,
    rank_position,
)
from coinpulse.functions.json_fields import FieldSpec, json_field, typed_fields
from coinpulse.functions.labels import market_tier, trend_category
from coinpulse.functions.money import (
    money_is_unparsable,
    parse_amount_lenient,
    parse_amount_strict,
    strip_non_numeric,
)
from coinpulse.functions.records import record_digest

__all__ = [
    "FieldSpec",
    "half_up",
    "json_field",
    "liquidity_ratio",
    "market_tier",
    "money_is_unparsable",
    "parse_amount_lenient",
    "parse_amount_strict",
    "price_change_pct",
    "price_diff",
    "rank_position",
    "record_digest",
    "strip_non_numeric",
    "trend_category",
    "typed_fields",
]
