"""DuckDB reference queries for the ``congestion`` reports."""

from hfc_analytics.plans.common_sql import (
    DOWN_PEAKS,
    GROUP_CHANNELS,
    TRUSTED_READINGS,
    UP_PEAKS,
)
from hfc_analytics.plans.extracts_sql import (
    SERVICE_GROUP_MODEMS,
    SERVICE_GROUP_TOPOLOGY,
)

CONGESTION_EPISODES = f"""
WITH congested AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY cmts_id, cable_mac, sg_id ORDER BY hour_start))
                  AS episode
    FROM ({UP_PEAKS})
    WHERE peak > 80
)
SELECT cmts_id, cable_mac, sg_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
       max(peak) AS max_peak, avg(peak) AS mean_peak
FROM congested
GROUP BY cmts_id, cable_mac, sg_id, episode
"""

_CONGESTED_GROUPS = f"""
SELECT cmts_id, cable_mac, sg_id, count(DISTINCT yearweek(hour_start)) AS congested_weeks, count(*) AS congested_hours
FROM ({UP_PEAKS})
WHERE peak > 80
GROUP BY ALL
"""

NODE_SPLIT_CANDIDATES = f"""
SELECT cmts_id, cable_mac, sg_id, congested_weeks, congested_hours, fiber_node, us_modem_count,
       row_number() OVER (ORDER BY congested_hours DESC, cmts_id, cable_mac, sg_id) AS split_priority
FROM ({_CONGESTED_GROUPS})
LEFT JOIN ({SERVICE_GROUP_TOPOLOGY}) USING (cmts_id, cable_mac, sg_id)
LEFT JOIN ({SERVICE_GROUP_MODEMS}) USING (cmts_id, cable_mac, sg_id)
WHERE congested_weeks >= 3
"""

LEGACY_MODEM_TARGETS = f"""
WITH seated AS (
    SELECT DISTINCT cm_mac, cmts_id, g.cable_mac, sg_id
    FROM cm_scq_up_day_facts JOIN ({GROUP_CHANNELS}) g USING (cmts_id, channel_name)
    WHERE cm_mac IN (SELECT macaddr FROM cm_attributes WHERE base_capability = 'docsis20')
      AND ptime = (SELECT max(ptime) FROM cm_scq_up_day_facts)
)
SELECT seated.*, congested_hours, count(*) OVER (PARTITION BY cmts_id, cable_mac, sg_id) AS legacy_modems
FROM seated NATURAL JOIN ({_CONGESTED_GROUPS})
"""

CHANNEL_LOAD_IMBALANCE = f"""
WITH daily AS (
    SELECT cmts_id, cable_mac, channel_name, ptime, max(ms_utilization) AS peak
    FROM up_util_facts
    WHERE ptime IS NOT NULL AND NOT isnan(ms_utilization)
    GROUP BY ALL
), loads AS (
    SELECT cmts_id, cable_mac, channel_name, avg(peak) AS level FROM daily GROUP BY ALL
)
SELECT cmts_id, cable_mac, sg_id, count(*) AS channels,
       first(channel_name ORDER BY level DESC, channel_name) AS busiest_channel,
       first(channel_name ORDER BY level, channel_name) AS idlest_channel,
       max(level) AS max_load, min(level) AS min_load, avg(level) AS mean_load,
       CASE WHEN avg(level) > 0 THEN max(level) / avg(level) END AS imbalance
FROM loads NATURAL JOIN ({GROUP_CHANNELS})
GROUP BY cmts_id, cable_mac, sg_id
HAVING count(*) >= 2
"""

DOWNSTREAM_OVERSUBSCRIPTION = f"""
WITH speeds AS (
    SELECT ptime, cmts_id, cable_mac, cm_mac, coalesce(max(profile_max_bw_down), 0) AS speed
    FROM cm_data_day_facts
    GROUP BY ALL
), sold AS (
    SELECT ptime, cmts_id, cable_mac, count(*) AS modems, CAST(sum(speed) AS BIGINT) AS sold_bps
    FROM speeds
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), spectrum AS (
    SELECT cmts_id, cable_mac, CAST(sum(width) AS BIGINT) AS hz
    FROM (SELECT cmts_id, cable_mac, channel_name, max(width) AS width FROM down_channel_config GROUP BY ALL)
    WHERE channel_name IS NOT NULL AND width > 0
    GROUP BY ALL
), peaks AS (
    SELECT cmts_id, cable_mac, CAST(hour_start AS DATE) AS ptime, max(peak) AS peak_util
    FROM ({DOWN_PEAKS})
    GROUP BY ALL
)
SELECT sold.*, coalesce(hz, 0) AS spectrum_hz, sold_bps / hz AS sold_bps_per_hz, peak_util
FROM sold LEFT JOIN spectrum USING (cmts_id, cable_mac) LEFT JOIN peaks USING (cmts_id, cable_mac, ptime)
"""

LOAD_ERROR_CORRELATION = f"""
WITH shares AS (
    SELECT cmts_id, cable_mac, sg_id, ptime, count(*) FILTER (rating <> 'Good') / count(*) AS share
    FROM ({TRUSTED_READINGS}) JOIN ({GROUP_CHANNELS}) USING (cmts_id, channel_name)
    GROUP BY ALL
), peaks AS (
    SELECT cmts_id, cable_mac, sg_id, CAST(hour_start AS DATE) AS ptime, max(peak) AS peak
    FROM ({UP_PEAKS})
    GROUP BY ALL
), centred AS (
    SELECT *, peak - avg(peak) OVER g AS x, share - avg(share) OVER g AS y
    FROM shares NATURAL JOIN peaks
    WINDOW g AS (PARTITION BY cmts_id, cable_mac, sg_id)
), groups AS (
    SELECT cmts_id, cable_mac, sg_id, count(*) AS days, avg(peak) AS mean_peak, avg(share) AS mean_error_share,
           CASE WHEN count(*) >= 3 AND count(DISTINCT peak) > 1 AND count(DISTINCT share) > 1
                THEN sum(x * y) / pow(sum(x * x) * sum(y * y), 0.5) END AS r
    FROM centred
    GROUP BY cmts_id, cable_mac, sg_id
)
SELECT * EXCLUDE (r), CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation FROM groups
"""
