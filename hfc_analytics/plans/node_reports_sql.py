"""DuckDB SQL reference queries for ``node_reports``."""

from hfc_analytics.plans.common_sql import GROUP_CHANNELS, TRUSTED_READINGS
from hfc_analytics.plans.extracts_sql import (
    DOWNSTREAM_UTILIZATION,
    UPSTREAM_UTILIZATION,
)
from hfc_analytics.plans.health_sql import NODE_HEALTH_BACKFILL, NODE_HEALTH_DAILY

NODE_HEALTH_TREND = f"""
WITH ranked AS ({NODE_HEALTH_BACKFILL})
SELECT a.ptime, fiber_node, cmts_id, a.health_score, a.attention_priority,
       max(b.health_score) FILTER (b.ptime = a.ptime - 1) AS previous_score,
       max(b.attention_priority - a.attention_priority) FILTER (b.ptime = a.ptime - 1) AS priority_gain,
       avg(b.health_score) AS mean_score_7d, count(*) AS days_7d
FROM ranked a JOIN ranked b USING (fiber_node, cmts_id)
WHERE a.ptime - b.ptime BETWEEN 0 AND 6
GROUP BY ALL
"""

WORST_NODES_PER_CMTS = f"""
SELECT cmts_id,
       row_number() OVER (PARTITION BY cmts_id ORDER BY sum(critical) DESC, sum(warning) DESC, fiber_node) AS place,
       fiber_node, count(*) AS days_ranked, CAST(sum(critical) AS BIGINT) AS critical_modem_days,
       CAST(sum(warning) AS BIGINT) AS warning_modem_days, avg(health_score) AS mean_score
FROM ({NODE_HEALTH_BACKFILL})
GROUP BY cmts_id, fiber_node
QUALIFY place <= 3
"""

NODE_OUTAGES = f"""
WITH down AS (
    SELECT *, ptime - CAST(row_number() OVER (PARTITION BY fiber_node, cmts_id ORDER BY ptime) AS INTEGER) AS spell
    FROM ({NODE_HEALTH_BACKFILL})
    WHERE offline / total_modems > 0.5
)
SELECT fiber_node, cmts_id, min(ptime) AS first_day, max(ptime) AS last_day, count(*) AS days,
       CAST(sum(offline) AS BIGINT) AS offline_modem_days, max(offline / total_modems) AS peak_offline_share
FROM down
GROUP BY fiber_node, cmts_id, spell
"""

NODE_SIGNAL_LEVELS = f"""
SELECT ptime, fiber_node, cmts_id, count(*) AS readings, count(DISTINCT cm_mac) AS modems,
       quantile_cont(snr_min, 0.1) AS snr_p10, quantile_cont(snr_min, 0.5) AS snr_median,
       quantile_cont(tx_max, 0.9) AS tx_p90
FROM ({TRUSTED_READINGS}) JOIN (SELECT DISTINCT * FROM channel_to_cmts_fiber_node) USING (cmts_id, channel_name)
WHERE fiber_node IS NOT NULL
GROUP BY ALL
"""

NODE_ERRORS_AS_OF = f"""
WITH kept AS ({TRUSTED_READINGS}), fed AS (
    SELECT DISTINCT ptime, cmts_id, channel_name, fiber_node
    FROM (SELECT DISTINCT ptime, cmts_id, channel_name FROM kept)
    JOIN channel_to_phy_fiber_node USING (cmts_id, channel_name)
    WHERE direction = 'UP' AND fiber_node IS NOT NULL AND CAST(last_update_time AS DATE) >= ptime
    QUALIFY rank() OVER (PARTITION BY ptime, cmts_id, channel_name ORDER BY last_update_time) = 1
)
SELECT ptime, cmts_id, fiber_node, count(*) AS readings, count(DISTINCT cm_mac) AS modems,
       count(*) FILTER (rating = 'Critical') AS critical_readings
FROM kept LEFT JOIN fed USING (ptime, cmts_id, channel_name)
GROUP BY ALL
"""

PHYSICAL_NODE_MODEMS = """
WITH confirmed AS (
    SELECT cmts_id, channel_name AS ref_chan, fiber_node
    FROM channel_to_phy_fiber_node
    WHERE direction = 'UP' AND COLUMNS(*) IS NOT NULL
    QUALIFY last_update_time = max(last_update_time) OVER (PARTITION BY cmts_id)
), links AS (
    SELECT *, count(DISTINCT fiber_node) OVER (PARTITION BY cmts_id, ref_chan) AS nodes FROM confirmed
), modems AS (
    SELECT cmts_id, cable_mac, cm_mac, min(channel_name) AS ref_chan
    FROM (FROM cm_scq_up_day_facts QUALIFY ptime = max(ptime) OVER ())
    GROUP BY ALL
)
SELECT fiber_node, cmts_id, count(DISTINCT cm_mac) AS modems,
       count(DISTINCT cm_mac) FILTER (nodes = 1) AS exclusive_modems
FROM links LEFT JOIN modems USING (cmts_id, ref_chan)
GROUP BY ALL
"""

NODE_HEALTH_WITH_LOAD = f"""
WITH serving AS (
    SELECT fiber_node, cmts_id, cable_mac, sg_id
    FROM channel_to_cmts_fiber_node JOIN ({GROUP_CHANNELS}) USING (cmts_id, channel_name)
)
SELECT fiber_node, cmts_id, total_modems, health_score, attention_priority,
       count(DISTINCT (cable_mac, sg_id)) FILTER (sg_id IS NOT NULL) AS service_groups,
       max(us_max_util) AS us_max_util, max(us_above_thresh) AS us_above_thresh,
       max(ds_max_util) AS ds_max_util, max(ds_above_thresh) AS ds_above_thresh
FROM ({NODE_HEALTH_DAILY})
LEFT JOIN serving USING (fiber_node, cmts_id)
LEFT JOIN ({UPSTREAM_UTILIZATION}) USING (cmts_id, cable_mac, sg_id)
LEFT JOIN ({DOWNSTREAM_UTILIZATION}) USING (cmts_id, cable_mac)
GROUP BY ALL
"""
