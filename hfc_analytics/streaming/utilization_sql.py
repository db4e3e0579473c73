"""DuckDB reference queries for the output of the ``utilization`` streams after all input is processed."""

from hfc_analytics.plans.load_sql import HOURLY_PEAK_UTILIZATION

HOURLY_PEAK_STREAM = f"""
SELECT * EXCLUDE (direction), (peak_util > 80) IS TRUE AS above_thresh
FROM ({HOURLY_PEAK_UTILIZATION})
WHERE direction = 'UP'
"""

LATEST_UTILIZATION_STREAM = """
WITH newest AS (
    FROM down_sg_util_facts
    WHERE cmts_id IS NOT NULL AND cable_mac IS NOT NULL AND NOT isnan(scqam_utilization)
    QUALIFY start_time = max(start_time) OVER (PARTITION BY cmts_id, cable_mac)
)
SELECT cmts_id, cable_mac, min(hub_id) AS hub_id, start_time, max(scqam_utilization) AS scqam_utilization,
       start_time < max(start_time) OVER () - INTERVAL 14 MINUTES AS silent
FROM newest
GROUP BY cmts_id, cable_mac, start_time
"""

HUB_SLIDING_LOAD_STREAM = """
WITH samples AS (
    SELECT DISTINCT * FROM down_sg_util_facts WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(scqam_utilization)
)
SELECT hub_id, time_bucket(INTERVAL 15 MINUTES, start_time) - to_minutes(back) AS window_start, count(*) AS samples,
       count(*) FILTER (scqam_utilization > 80) AS above_thresh,
       avg(scqam_utilization) AS mean_util, max(scqam_utilization) AS peak_util
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM samples)
GROUP BY ALL
"""
