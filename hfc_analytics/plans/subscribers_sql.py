"""DuckDB reference queries that compute exact results for the jobs in ``subscribers``."""

MODEM_REGISTRY_MERGE = """
WITH seen AS (
    SELECT cm_mac, min(ptime) AS first_seen, max(ptime) AS last_seen, count(DISTINCT ptime) AS days_seen
    FROM cm_data_day_facts
    GROUP BY cm_mac
), latest AS (
    SELECT s.*, min(cmts_id) AS cmts_id, count(DISTINCT cmts_id) AS cmts_count,
           max(profile_max_bw_down) AS bw_down, max(profile_max_bw_up) AS bw_up
    FROM seen s JOIN cm_data_day_facts f ON f.cm_mac = s.cm_mac AND f.ptime = s.last_seen
    GROUP BY ALL
)
SELECT *, (SELECT max(base_capability) FROM cm_attributes WHERE macaddr = cm_mac) AS base_capability FROM latest
"""

MODEM_LOCATION_HISTORY = """
WITH places AS (
    SELECT cm_mac, ptime, cmts_id, cable_mac
    FROM cm_data_day_facts
    WHERE ptime IS NOT NULL AND cm_mac IS NOT NULL AND cmts_id IS NOT NULL AND cable_mac <> ''
    QUALIFY row_number() OVER (PARTITION BY cm_mac, ptime ORDER BY cmts_id, cable_mac) = 1
), labelled AS (
    SELECT *, row_number() OVER (PARTITION BY cm_mac ORDER BY ptime)
              - row_number() OVER (PARTITION BY cm_mac, cmts_id, cable_mac ORDER BY ptime) AS stay
    FROM places
)
SELECT cm_mac, min(ptime) AS valid_from, lead(min(ptime)) OVER (PARTITION BY cm_mac ORDER BY min(ptime)) AS valid_to,
       cmts_id, cable_mac, count(*) AS days_seen
FROM labelled
GROUP BY cm_mac, cmts_id, cable_mac, stay
"""

MODEM_CHURN = """
WITH seen AS (
    FROM (SELECT DISTINCT ptime, cmts_id, cm_mac FROM cm_data_day_facts) WHERE COLUMNS(*) IS NOT NULL
), today AS (
    SELECT *, TRUE AS here, ptime = min(ptime) OVER (PARTITION BY cm_mac) AS debut FROM seen
), yesterday AS (
    SELECT ptime + 1 AS ptime, cmts_id, cm_mac, TRUE AS was_here FROM seen
)
SELECT ptime, cmts_id, count(here) AS modems, count(*) FILTER (was_here IS NULL) AS gained,
       count(*) FILTER (here IS NULL) AS lost, count(*) FILTER (debut) AS first_seen
FROM today FULL JOIN yesterday USING (ptime, cmts_id, cm_mac)
WHERE ptime > (SELECT min(ptime) FROM seen) AND ptime <= (SELECT max(ptime) FROM seen)
GROUP BY ALL
"""

SPEED_TIER_CHANGES = """
WITH speeds AS (
    SELECT cm_mac, ptime, max(profile_max_bw_down) AS speed
    FROM cm_data_day_facts
    WHERE ptime IS NOT NULL AND cm_mac IS NOT NULL AND profile_max_bw_down > 0
    GROUP BY ALL
)
SELECT a.cm_mac, a.ptime, b.ptime AS previous_day, b.speed AS old_bps, a.speed AS new_bps,
       CASE WHEN a.speed > b.speed THEN 'upgrade' ELSE 'downgrade' END AS change_type
FROM speeds a ASOF JOIN speeds b ON a.cm_mac = b.cm_mac AND a.ptime > b.ptime
WHERE a.speed <> b.speed
"""

FREQUENT_MACS_APPROX = """
SELECT cmts_id, cm_mac, count(*) AS estimated_rows,
       CAST(sum(count(*)) OVER (PARTITION BY cmts_id) AS BIGINT) AS cmts_rows
FROM cm_scq_up_day_facts
WHERE cmts_id IS NOT NULL AND cm_mac IS NOT NULL
GROUP BY cmts_id, cm_mac
QUALIFY 50 * estimated_rows >= cmts_rows
"""

# The exact counts that distinct_modems_approx estimates.
ACTIVE_MODEMS = """
WITH seen AS (
    FROM (SELECT DISTINCT ptime, cmts_id, cm_mac FROM cm_scq_up_day_facts) WHERE COLUMNS(*) IS NOT NULL
), scoped AS (
    SELECT 'cmts' AS level, * FROM seen UNION SELECT 'network', ptime, NULL, cm_mac FROM seen
)
SELECT d.level, d.ptime, d.cmts_id, count(DISTINCT cm_mac) FILTER (s.ptime = d.ptime) AS modems_day,
       count(DISTINCT cm_mac) AS modems_7d
FROM (SELECT DISTINCT level, ptime, cmts_id FROM scoped) d
JOIN scoped s ON s.cmts_id IS NOT DISTINCT FROM d.cmts_id AND d.ptime - s.ptime BETWEEN 0 AND 6
GROUP BY ALL
"""
