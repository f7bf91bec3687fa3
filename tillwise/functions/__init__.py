"""Column expressions shared by the jobs: trading day, order types, allocation, lookups."""

from tillwise.functions.columns import (
    COUNTED_TYPES,
    DAY_START_HOUR,
    NULL_TOKENS,
    ORDER_TYPE_CODES,
    allocate_net_sales,
    business_date,
    day_group,
    decode_order_type,
    match_key,
    order_hour,
    party_size_bucket,
    safe_ratio,
)

__all__ = [
    "COUNTED_TYPES",
    "DAY_START_HOUR",
    "NULL_TOKENS",
    "ORDER_TYPE_CODES",
    "allocate_net_sales",
    "business_date",
    "day_group",
    "decode_order_type",
    "match_key",
    "order_hour",
    "party_size_bucket",
    "safe_ratio",
]
