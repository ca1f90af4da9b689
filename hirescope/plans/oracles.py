"""Reference SQL for queries whose result plain SQL can state, by query name.

The SQL is DuckDB dialect over the landed tables registered as views under
their own names; it sits beside each query's code and is collected here.
"""

from hirescope.plans.calls import (
    CALLS_BY_WEEKDAY_AND_REASON_SQL,
    CALLS_PER_REASON_SQL,
    CALLS_PER_TOWNSHIP_SQL,
    DISTINCT_VALUES_PER_COLUMN_SQL,
    TOP_ZIPS_SQL,
)

ORACLE_SQL = {
    "call_reason": CALLS_PER_REASON_SQL,
    "value_counts": CALLS_PER_TOWNSHIP_SQL,
    "top_k": TOP_ZIPS_SQL,
    "distinct_counts": DISTINCT_VALUES_PER_COLUMN_SQL,
    "weekday_reason_counts": CALLS_BY_WEEKDAY_AND_REASON_SQL,
}
