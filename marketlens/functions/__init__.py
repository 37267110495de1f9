"""Column expressions: timestamp parsing, text widths and business measures."""

from marketlens.functions.measures import (
    delay_days,
    delivery_timeline,
    delivery_timeliness,
    line_revenue,
    money_label,
    count_label,
    recency_days,
    rfm_segment,
)
from marketlens.functions.text import normalize_name, truncate_utf8, zip_label
from marketlens.functions.timestamps import (
    is_blank,
    is_valid_timestamp_text,
    parse_timestamp,
)

__all__ = [
    "count_label", "delay_days", "delivery_timeline", "delivery_timeliness", "is_blank",
    "is_valid_timestamp_text", "line_revenue", "money_label", "normalize_name",
    "parse_timestamp", "recency_days", "rfm_segment", "truncate_utf8", "zip_label",
]
