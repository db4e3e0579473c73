"""DuckDB SQL reference query for ``field_work`` fault localization with the default evidence settings."""

from hfc_analytics.plans.common_sql import GROUP_CHANNELS, TRUSTED_READINGS, UP_PEAKS
from hfc_analytics.plans.modem_health_sql import DAILY_CATEGORIES

FAULT_LOCALIZATION = f"""
WITH resetting AS (
    SELECT DISTINCT ptime, cm_mac, true AS resets FROM cm_status_day_facts WHERE reset_counts > 3
), signs AS (
    SELECT *, (resets IS NOT NULL OR partial_service IS DISTINCT FROM 'none(0)')
              AND bool_and(rating = 'Good') OVER (PARTITION BY ptime, cm_mac) AS disrupted_without_errors
    FROM ({TRUSTED_READINGS}) LEFT JOIN resetting USING (ptime, cm_mac)
), uses AS (
    SELECT ptime, cm_mac, cmts_id, channel_name, category,
           bool_or(rating <> 'Good' OR category = 'Offline' OR disrupted_without_errors) AS suffers,
           bool_or(rating <> 'Good') AND min(snr_min) FILTER (isfinite(snr_min)) >= 30 AS errs_without_noise
    FROM signs JOIN ({DAILY_CATEGORIES}) USING (ptime, cm_mac)
    GROUP BY ALL
), channels AS (
    SELECT ptime, cmts_id, channel_name, count(*) FILTER (suffers) >= greatest(3, count(*) / 2) AS troubled,
           count(*) FILTER (errs_without_noise) > count(*) FILTER (suffers) / 2 AS clean
    FROM uses
    WHERE cmts_id IS NOT NULL AND channel_name IS NOT NULL
    GROUP BY ALL
), overloaded AS (
    SELECT ptime, cmts_id, channel_name, min(cable_mac || ' ' || sg_id) AS service_group
    FROM channels NATURAL JOIN ({GROUP_CHANNELS}) NATURAL JOIN ({UP_PEAKS})
    WHERE troubled AND clean AND peak > 80 AND CAST(hour_start AS DATE) = ptime
    GROUP BY ALL
), on_faulty_nodes AS (
    SELECT ptime, cmts_id, channel_name, fiber_node
    FROM channels
    NATURAL LEFT JOIN overloaded
    NATURAL JOIN (SELECT DISTINCT * FROM channel_to_cmts_fiber_node WHERE fiber_node IS NOT NULL)
    QUALIFY avg(CAST(troubled AND service_group IS NULL AS INT)) OVER (PARTITION BY ptime, cmts_id, fiber_node) > 0.5
), explanations AS (
    SELECT uses.*, 1 AS width, 'node' AS cause, fiber_node AS element FROM uses NATURAL JOIN on_faulty_nodes
    UNION ALL
    SELECT uses.*, 2, 'congestion', service_group FROM uses NATURAL JOIN overloaded WHERE suffers
    UNION ALL
    SELECT uses.*, 3, 'channel', channel_name FROM uses NATURAL JOIN channels WHERE suffers AND troubled
    UNION ALL
    SELECT *, 4, 'wiring', cm_mac FROM uses
), attributed AS (
    SELECT ptime, cm_mac, category, cause, cmts_id, element
    FROM explanations
    WHERE category <> 'Good'
    QUALIFY row_number() OVER (PARTITION BY ptime, cm_mac ORDER BY width, element, cmts_id NULLS LAST) = 1
), spells AS (
    SELECT *, ptime - CAST(dense_rank() OVER (PARTITION BY cause, cmts_id, element ORDER BY ptime) AS INT) AS spell
    FROM attributed
), started AS (
    SELECT *, min(ptime) OVER (PARTITION BY cause, cmts_id, element, spell) AS incident_start FROM spells
)
SELECT ptime, cm_mac, category, cause, cmts_id, element,
       md5(concat_ws('/', incident_start, hex(cause), hex(cmts_id), hex(element))) AS incident_id, incident_start
FROM started
"""
