"""Relational operators: deduplication, calendar and key joins, distinct rows."""

from dosemart.operators.components import components
from dosemart.operators.ordered import (add_row_id, max_before, previous_value,
                                        total_before)
from dosemart.operators.relational import (distinct_bookings, distinct_rows,
                                           drop_index_column, exclude_prefix,
                                           has_unique_ids, hashed_on_id, join_calendar,
                                           key_equals_gid, mark_unique_ids,
                                           sort_by_hidden_key,
                                           sort_desc_nulls_first,
                                           stamp_execution_date)
from dosemart.operators.similar import similar_texts

__all__ = ["add_row_id", "components", "distinct_bookings", "distinct_rows", "drop_index_column",
           "exclude_prefix", "has_unique_ids", "hashed_on_id", "join_calendar", "key_equals_gid",
           "mark_unique_ids", "max_before",
           "previous_value", "similar_texts", "sort_by_hidden_key", "sort_desc_nulls_first",
           "stamp_execution_date", "total_before"]
