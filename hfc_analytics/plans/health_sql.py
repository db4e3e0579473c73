"""DuckDB SQL reference queries for the ``health`` jobs over their default periods."""

from hfc_analytics.plans.common_sql import DISTINCT_READINGS, same
from hfc_analytics.plans.modem_health_sql import (
    CLONED_MODEMS,
    MODEM_CLASSIFICATION,
    MODEM_NODE_MAPPING,
)

NODE_HEALTH_BACKFILL = f"""
WITH counts AS (
    SELECT ptime, fiber_node, cmts_id,
           count(*) FILTER (category = 'Good') AS good,
           count(*) FILTER (category = 'Warning') AS warning,
           count(*) FILTER (category = 'Critical') AS critical,
           count(*) FILTER (category = 'Offline') AS offline,
           count(*) AS total_modems
    FROM ({MODEM_NODE_MAPPING})
    WHERE fiber_node IS NOT NULL AND cmts_id IS NOT NULL
    GROUP BY ALL
), rates AS (
    SELECT *, critical / total_modems AS critical_rate, warning / total_modems AS warning_rate,
           (critical + warning) * (total_modems / max(total_modems) OVER (PARTITION BY ptime)) AS node_size_amplified
    FROM counts
), scores AS (
    SELECT *, 100 - 45 * critical_rate - 25 * warning_rate - 30 * (node_size_amplified / total_modems) AS health_score
    FROM rates
)
SELECT *, row_number() OVER (PARTITION BY ptime ORDER BY health_score, fiber_node, cmts_id) AS attention_priority
FROM scores
"""

NODE_HEALTH_DAILY = f"""
SELECT * REPLACE ('2024-01-30T12:00:00' AS ptime) FROM ({NODE_HEALTH_BACKFILL}) r WHERE r.ptime = DATE '2024-01-30'
"""

NODE_HEALTH_UPSERT = f"""
SELECT fiber_node, cmts_id, min(ptime) OVER node AS first_day, ptime AS last_day, count(*) OVER node AS days_ranked,
       total_modems, health_score, attention_priority
FROM ({NODE_HEALTH_BACKFILL})
WINDOW node AS (PARTITION BY fiber_node, cmts_id)
QUALIFY ptime = max(ptime) OVER node
"""

HEALTH_RUN_METRICS = f"""
WITH readings AS ({DISTINCT_READINGS}),
clones AS ({CLONED_MODEMS}),
kept AS (FROM readings ANTI JOIN clones USING (ptime, cm_mac)),
status AS (SELECT DISTINCT * FROM cm_status_day_facts),
classified AS ({MODEM_CLASSIFICATION}),
mapped AS (
    SELECT ptime, fiber_node
    FROM classified c
    LEFT JOIN (SELECT DISTINCT * FROM channel_to_cmts_fiber_node) m ON {same("c", "m", "cmts_id", "channel_name")}
)
SELECT ptime, raw_rows,
       (SELECT count(*) FROM readings WHERE ptime = d.ptime) AS distinct_rows,
       (SELECT count(*) FROM clones WHERE ptime = d.ptime) AS cloned_macs,
       (SELECT count(*) FROM kept WHERE ptime = d.ptime) AS kept_rows,
       (SELECT count(DISTINCT cm_mac) FROM kept WHERE ptime = d.ptime) AS kept_modems,
       (SELECT count(*) FROM status WHERE ptime = d.ptime) AS status_rows,
       (SELECT count(DISTINCT cm_mac) FROM status WHERE ptime = d.ptime) AS status_modems,
       (SELECT count(*) FROM classified WHERE ptime = d.ptime) AS classified_rows,
       (SELECT count(*) FROM classified WHERE ptime = d.ptime AND online_count IS NULL) AS rows_without_online_count,
       (SELECT count(*) FROM mapped WHERE ptime = d.ptime AND fiber_node IS NULL) AS rows_without_node
FROM (SELECT ptime, count(*) AS raw_rows FROM cm_scq_up_day_facts WHERE ptime IS NOT NULL GROUP BY ptime) d
"""
