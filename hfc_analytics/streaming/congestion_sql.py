"""DuckDB reference queries for the output of the ``congestion`` streams after all input is processed."""


def _congested_samples_sql(table: str) -> str:
    return f"""
FROM (SELECT DISTINCT * EXCLUDE (hub_id) FROM {table})
WHERE COLUMNS(*) IS NOT NULL AND scqam_utilization > 80 AND NOT isnan(scqam_utilization)
"""


CONGESTION_ALERT_STREAM = f"""
WITH times AS (
    SELECT cmts_id, cable_mac, start_time, max(scqam_utilization) AS peak,
           lag(start_time) OVER (PARTITION BY cmts_id, cable_mac ORDER BY start_time) AS before
    FROM ({_congested_samples_sql("down_sg_util_facts")})
    GROUP BY cmts_id, cable_mac, start_time
), labelled AS (
    SELECT *, count(*) FILTER (start_time > before + INTERVAL 20 MINUTES)
                  OVER (PARTITION BY cmts_id, cable_mac ORDER BY start_time) AS alert
    FROM times
)
SELECT cmts_id, cable_mac, min(start_time) AS first_time, max(start_time) AS last_time, count(*) AS sample_times,
       max(peak) AS peak_util
FROM labelled
GROUP BY cmts_id, cable_mac, alert
"""

TWO_WAY_CONGESTION_STREAM = f"""
SELECT cmts_id, cable_mac, sg_id, u.start_time AS up_time, u.scqam_utilization AS up_util,
       d.start_time AS down_time, d.scqam_utilization AS down_util
FROM ({_congested_samples_sql("up_sg_util_facts")}) u JOIN ({_congested_samples_sql("down_sg_util_facts")}) d USING (cmts_id, cable_mac)
WHERE d.start_time BETWEEN u.start_time - INTERVAL 14 MINUTES AND u.start_time + INTERVAL 14 MINUTES
"""
