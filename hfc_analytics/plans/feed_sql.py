"""DuckDB SQL reference queries for the deterministic results of the ``feed`` jobs."""

from hfc_analytics.plans.common_sql import DOWNSTREAM_DOCUMENT

DOWNSTREAM_FEED_POLL = f"""
SELECT {DOWNSTREAM_DOCUMENT}
FROM down_sg_util_facts
QUALIFY start_time + INTERVAL 14 MINUTES >= max(start_time) OVER ()
"""

EXPORTED_DOCUMENTS = (
    f"SELECT {DOWNSTREAM_DOCUMENT} FROM down_sg_util_facts WHERE start_time IS NOT NULL"
)

DRY_RUN_COUNTS = """
SELECT CAST(start_time AS DATE) AS sample_date, count(*) AS documents,
       count(*) FILTER (scqam_utilization BETWEEN 0 AND 100) AS accepted, documents - accepted AS rejected
FROM down_sg_util_facts
WHERE start_time IS NOT NULL
GROUP BY sample_date
"""
