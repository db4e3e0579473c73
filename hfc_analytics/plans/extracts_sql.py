"""DuckDB reference queries for the ``extracts`` reports: query builders for any period, and constants for one week."""

from datetime import datetime

from hfc_analytics.plans.common_sql import WEEK_END, WEEK_START, number, same


def _utilization_sql(
    table: str, keys: str, prefix: str, start: datetime, end: datetime
) -> str:
    return f"""
WITH hours AS (
    SELECT {keys}, date_trunc('hour', start_time), max({number("scqam_utilization")}) AS peak, max(start_time) AS seen
    FROM {table}
    WHERE start_time >= TIMESTAMP '{start}' AND start_time <= TIMESTAMP '{end}'
    GROUP BY ALL
)
SELECT {keys}, max(peak) AS {prefix}_max_util, avg(peak) AS {prefix}_avg_util,
       count(*) FILTER (peak > 80) AS {prefix}_above_thresh, count(peak) AS {prefix}_total_count,
       strftime(max(seen), '%Y-%m-%dT%H:%M:%SZ') AS iso_time_s
FROM hours
GROUP BY ALL
"""


def upstream_utilization(start: datetime, end: datetime) -> str:
    """Build the query that summarizes hourly peaks per upstream series from ``start`` to ``end``."""
    return _utilization_sql(
        "up_sg_util_facts", "hub_id, cmts_id, cable_mac, sg_id", "us", start, end
    )


def downstream_utilization(start: datetime, end: datetime) -> str:
    """Build the query that summarizes hourly peaks per downstream series from ``start`` to ``end``."""
    return _utilization_sql(
        "down_sg_util_facts", "hub_id, cmts_id, cable_mac", "ds", start, end
    )


def service_group_minislot_peak(start: datetime, end: datetime) -> str:
    """Build the query for peak mini-slot utilization per service group over the dates from ``start`` to ``end``."""
    return f"""
SELECT c.cmts_id, c.cable_mac, c.sg_id, max({number("ms_utilization")}) AS ms_utilization
FROM up_util_facts f
JOIN up_channel_config c ON f.cmts_id = c.cmts_id AND f.cable_mac = c.cable_mac AND {same("f", "c", "channel_name")}
WHERE sg_id IS NOT NULL AND ptime >= DATE '{start.date()}' AND ptime <= DATE '{end.date()}'
GROUP BY ALL
"""


def _snapshot_sql(table: str, end: datetime) -> str:
    return f"FROM {table} WHERE ptime <= DATE '{end.date()}' QUALIFY rank() OVER (ORDER BY ptime DESC) = 1"


def profile_mix(end: datetime) -> str:
    """Build the query for average provisioned speeds per MAC domain in the latest snapshot as of ``end``."""
    return f"""
WITH entries AS (
    SELECT cmts_id, cable_mac, cm_mac, max(profile_max_bw_down) AS down, max(profile_max_bw_up) AS up
    FROM ({_snapshot_sql("cm_data_day_facts", end)})
    GROUP BY ALL
)
SELECT cmts_id, cable_mac, avg(down) AS ds_mix_profile, avg(up) AS us_mix_profile, count(*) AS cm_count
FROM entries
GROUP BY ALL
"""


def service_group_modems(end: datetime) -> str:
    """Build the query for modem counts per service group in the latest snapshot as of ``end``."""
    version_count_exprs = ", ".join(
        f"count(*) FILTER (cm_mac IN (SELECT macaddr FROM cm_attributes WHERE base_capability = '{version}')) "
        f"AS {version}_cm_count"
        for version in ("docsis20", "docsis30", "docsis31")
    )
    return f"""
WITH members AS (
    SELECT DISTINCT cmts_id, r.cable_mac, sg_id, cm_mac
    FROM ({_snapshot_sql("cm_scq_up_day_facts", end)}) r JOIN up_channel_config USING (cmts_id, channel_name)
    WHERE length(r.cable_mac) > 0
), counts AS (
    SELECT cmts_id, cable_mac, sg_id, count(cm_mac) AS us_modem_count, {version_count_exprs}
    FROM members
    GROUP BY cmts_id, cable_mac, sg_id
)
SELECT *,
       (SELECT CASE WHEN count(*) > 0 THEN count(DISTINCT c.sg_id) END
        FROM up_channel_config c WHERE c.cmts_id = g.cmts_id AND c.cable_mac = g.cable_mac) AS sg_size,
       CAST(sum(us_modem_count) OVER (PARTITION BY cmts_id, cable_mac) AS BIGINT) AS ds_modem_count
FROM counts g
"""


UPSTREAM_UTILIZATION = upstream_utilization(WEEK_START, WEEK_END)
DOWNSTREAM_UTILIZATION = downstream_utilization(WEEK_START, WEEK_END)
SERVICE_GROUP_MINISLOT_PEAK = service_group_minislot_peak(WEEK_START, WEEK_END)
PROFILE_MIX = profile_mix(WEEK_END)
SERVICE_GROUP_MODEMS = service_group_modems(WEEK_END)

CHANNEL_MINISLOT_PEAK = f"""
SELECT cmts_id, cable_mac, channel_name, max({number("ms_utilization")}) AS ms_utilization
FROM up_util_facts
WHERE ptime >= DATE '{WEEK_START.date()}' AND ptime <= DATE '{WEEK_END.date()}'
GROUP BY ALL
"""

SERVICE_GROUP_TOPOLOGY = """
SELECT cmts_id, cable_mac, sg_id, min(channel_name) AS ref_chan, count(*) AS link_count, min(fiber_node) AS fiber_node
FROM (FROM channel_to_phy_fiber_node WHERE direction = 'UP') NATURAL JOIN up_channel_config
GROUP BY ALL
"""

UPSTREAM_CHANNEL_CONFIG = "SELECT * FROM up_channel_config"

DOWNSTREAM_CHANNEL_COUNT = """
SELECT cmts_id, cable_mac, count(channel_name) AS ds_chcount FROM down_channel_config WHERE width = 6000000 GROUP BY ALL
"""

CHANNEL_INVENTORY = f"""
SELECT g.*,
       (SELECT CASE WHEN count(*) > 0 THEN count(DISTINCT channel_name) END FROM up_channel_config c
        WHERE c.cmts_id = g.cmts_id AND c.cable_mac = g.cable_mac AND c.sg_id = g.sg_id) AS us_chcount,
       count(g.sg_id) OVER (PARTITION BY g.cmts_id, g.cable_mac) AS sg_size,
       d.ds_chcount
FROM (SELECT DISTINCT cmts_id, cable_mac, sg_id FROM up_channel_config) g
LEFT JOIN ({DOWNSTREAM_CHANNEL_COUNT}) d ON {same("g", "d", "cmts_id", "cable_mac")}
"""

MODEM_REFERENCE_CHANNEL = """
SELECT cmts_id, cable_mac, cm_mac, min(channel_name) AS ref_chan FROM cm_scq_up_day_facts GROUP BY ALL
"""

CURRENT_CHANNEL_NODES = """
SELECT cmts_id, channel_name AS ref_chan, fiber_node
FROM channel_to_phy_fiber_node
QUALIFY last_update_time = max(last_update_time) OVER () AND direction = 'UP'
"""

CAPACITY_EXTRACTS = " UNION ALL ".join(
    f"SELECT '{name}' AS extract_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "upstream_utilization": UPSTREAM_UTILIZATION,
        "downstream_utilization": DOWNSTREAM_UTILIZATION,
        "channel_minislot_peak": CHANNEL_MINISLOT_PEAK,
        "profile_mix": PROFILE_MIX,
        "service_group_modems": SERVICE_GROUP_MODEMS,
        "service_group_topology": SERVICE_GROUP_TOPOLOGY,
        "modem_reference_channel": MODEM_REFERENCE_CHANNEL,
        "current_channel_nodes": CURRENT_CHANNEL_NODES,
        "upstream_channel_config": UPSTREAM_CHANNEL_CONFIG,
        "downstream_channel_count": DOWNSTREAM_CHANNEL_COUNT,
    }.items()
)
