"""DuckDB reference query for the output of the ``feed`` stream after all input is processed."""

from hfc_analytics.plans.common_sql import DOWNSTREAM_DOCUMENT

DOWNSTREAM_FEED_STREAM = f"""
WITH samples AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(scqam_utilization) THEN scqam_utilization END AS scqam_utilization)
    FROM down_sg_util_facts
    WHERE start_time IS NOT NULL
)
SELECT {DOWNSTREAM_DOCUMENT} FROM samples
"""
