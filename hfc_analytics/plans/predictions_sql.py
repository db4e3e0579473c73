"""DuckDB reference queries for evaluating the models in ``predictions``."""

from hfc_analytics.plans.common_sql import FINITE_UP_PEAKS
from hfc_analytics.plans.modem_health_sql import MODEM_CLASSIFICATION

HELD_OUT_OUTCOMES = f"""
WITH days AS (
    SELECT ptime, cm_mac, bool_or(category = 'Critical') AS critical FROM ({MODEM_CLASSIFICATION}) GROUP BY ALL
)
SELECT a.ptime, a.cm_mac, b.critical AS turned_critical
FROM days a LEFT JOIN days b ON a.cm_mac = b.cm_mac AND b.ptime = a.ptime + 1
WHERE NOT a.critical AND a.ptime >= DATE '2024-01-25'
"""

MEAN_PEAKS_BY_HOUR = f"""
WITH means AS (
    SELECT cmts_id, cable_mac, sg_id, hour(hour_start) AS h, avg(peak) AS mean FROM ({FINITE_UP_PEAKS}) GROUP BY ALL
)
SELECT cmts_id, cable_mac, sg_id, list(mean ORDER BY h) AS mean_peaks
FROM means
GROUP BY cmts_id, cable_mac, sg_id
HAVING count(*) = 24 AND avg(mean) > 0
"""
