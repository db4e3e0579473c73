"""DuckDB SQL reference queries for the ``modem_health`` reports."""

from hfc_analytics.plans.common_sql import (
    DISTINCT_READINGS,
    TRUSTED_READINGS,
    WORST_CATEGORY,
    same,
)

CLONED_MODEMS = f"""
SELECT ptime, cm_mac, count(*) AS row_count, count(DISTINCT cmts_id) AS cmts_count,
       count(DISTINCT (cmts_id, channel_name)) FILTER (cmts_id || channel_name IS NOT NULL) AS channel_count
FROM ({DISTINCT_READINGS})
WHERE cm_mac IS NOT NULL
GROUP BY ptime, cm_mac
HAVING count(*) > 8
"""

CHANNEL_STATUS_COUNTS = f"""
SELECT ptime, cmts_id, channel_name,
       count(*) FILTER (rating = 'Good') AS good,
       count(*) FILTER (rating = 'Warning') AS warning,
       count(*) FILTER (rating = 'Critical') AS critical,
       count(DISTINCT cm_mac) AS modems
FROM ({TRUSTED_READINGS})
GROUP BY ALL
"""

MODEM_DAY_SUMMARY = f"""
SELECT ptime, cm_mac, {WORST_CATEGORY} AS channel_status,
       CASE WHEN count(*) FILTER (partial_service = 'none(0)') = count(*) THEN 'none(0)' ELSE 'Present' END
           AS partial_service,
       min(channel_name) AS channel_name, max(tx_max) AS tx_max
FROM (SELECT *, rating AS category FROM ({TRUSTED_READINGS}))
GROUP BY ptime, cm_mac
"""

MODEM_CLASSIFICATION = f"""
SELECT ptime, cm_mac, cmts_id, online_count, reset_counts, channel_name,
       CASE WHEN online_count = 0 THEN 'Offline'
            WHEN reset_counts > 3 OR partial_service = 'Present' THEN 'Critical'
            ELSE channel_status END AS category
FROM ({MODEM_DAY_SUMMARY}) LEFT JOIN (SELECT DISTINCT * FROM cm_status_day_facts) USING (ptime, cm_mac)
"""

DAILY_CATEGORIES = f"SELECT ptime, cm_mac, {WORST_CATEGORY} AS category FROM ({MODEM_CLASSIFICATION}) GROUP BY 1, 2"

MODEM_NODE_MAPPING = f"""
SELECT DISTINCT ptime, cm_mac, c.cmts_id, m.fiber_node, c.channel_name,
       {WORST_CATEGORY} OVER (PARTITION BY ptime, cm_mac) AS category
FROM ({MODEM_CLASSIFICATION}) c
LEFT JOIN channel_to_cmts_fiber_node m ON {same("c", "m", "cmts_id", "channel_name")}
"""

UNRANKED_MODEMS = f"""
WITH addresses AS (
    SELECT ptime, cm_mac, min(channel_name) AS channel_name, count(*) AS readings
    FROM ({DISTINCT_READINGS})
    WHERE cm_mac IS NOT NULL
    GROUP BY ptime, cm_mac
), counted AS (
    SELECT ptime, cm_mac FROM ({MODEM_NODE_MAPPING}) WHERE fiber_node IS NOT NULL AND cmts_id IS NOT NULL
)
SELECT ptime, cm_mac, channel_name,
       CASE WHEN readings > 8 THEN 'cloned'
            WHEN EXISTS (FROM cm_status_day_facts s WHERE s.ptime = a.ptime AND s.cm_mac = a.cm_mac) THEN 'no_node'
            ELSE 'no_status' END AS reason
FROM addresses a ANTI JOIN counted USING (ptime, cm_mac)
"""

CATEGORY_HISTOGRAM = f"""
WITH classified AS ({MODEM_CLASSIFICATION}), counts AS (
    SELECT 'cmts' AS level, ptime, cmts_id, category, count(*) AS row_count FROM classified GROUP BY ALL
    UNION ALL
    SELECT 'network', ptime, NULL, category, count(*) FROM classified GROUP BY ptime, category
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY level, ptime, cmts_id) AS share FROM counts
"""

CHRONIC_MODEMS = f"""
WITH critical AS (
    SELECT cm_mac, ptime FROM ({DAILY_CATEGORIES}) WHERE category = 'Critical'
), firsts AS (
    SELECT a.* FROM critical a ANTI JOIN critical b ON a.cm_mac = b.cm_mac AND b.ptime = a.ptime - 1
), lasts AS (
    SELECT a.* FROM critical a ANTI JOIN critical b ON a.cm_mac = b.cm_mac AND b.ptime = a.ptime + 1
)
SELECT f.cm_mac, f.ptime AS first_day, l.ptime AS last_day, l.ptime - f.ptime + 1 AS days,
       l.ptime = (SELECT max(ptime) FROM cm_scq_up_day_facts) AS ongoing
FROM firsts f ASOF JOIN lasts l ON f.cm_mac = l.cm_mac AND f.ptime <= l.ptime
WHERE l.ptime - f.ptime >= 2
"""

MODEM_CATEGORY_TRANSITIONS = f"""
WITH daily AS ({DAILY_CATEGORIES}), counts AS (
    SELECT a.ptime, a.category AS from_category, coalesce(b.category, 'Absent') AS to_category, count(*) AS modems
    FROM daily a LEFT JOIN daily b ON a.cm_mac = b.cm_mac AND b.ptime = a.ptime + 1
    WHERE a.ptime < (SELECT max(ptime) FROM cm_scq_up_day_facts)
    GROUP BY ALL
)
SELECT *, modems / sum(modems) OVER (PARTITION BY ptime, from_category) AS share FROM counts
"""
