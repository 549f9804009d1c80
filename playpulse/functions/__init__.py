"""Column expressions shared by the operators."""

from playpulse.functions.columns import (
    col,
    is_view_event,
    metric_decimal,
    utc_date_from_millis,
    utc_date_of_timestamp,
    whole_second_from_millis,
)

__all__ = ["col", "is_view_event", "metric_decimal", "utc_date_from_millis",
           "utc_date_of_timestamp", "whole_second_from_millis"]
