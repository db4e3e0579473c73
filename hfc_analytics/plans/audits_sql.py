"""DuckDB reference queries for the ``audits`` reports."""

from hfc_analytics.plans.common_sql import TRUSTED_READINGS
from hfc_analytics.schemas import DATABASE_TABLES


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    is_blank = (
        f"regexp_full_match({column}, ' *')" if data_type == "string" else "FALSE"
    )
    is_nan = f"isnan({column})" if data_type == "double" else "FALSE"
    is_out_of_range = f"{column} < 0" if data_type == "bigint" else "FALSE"
    if column in ("scqam_utilization", "ms_utilization", "cer_max", "ccer_max"):
        is_out_of_range = f"NOT isnan({column}) AND ({column} < 0 OR {column} > 100)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       count(*) - count({column}) AS null_count, count(*) FILTER ({is_blank}) AS blank_count,
       count(*) FILTER ({is_nan}) AS nan_count, count(*) FILTER ({is_out_of_range}) AS out_of_range_count
FROM {table}
"""


SOURCE_VALIDATION = " UNION ALL ".join(
    _column_profile_sql(table.name, column, data_type)
    for table in DATABASE_TABLES
    for column, data_type in table.columns.items()
)

ORPHAN_KEY_AUDIT = " UNION ALL ".join(
    f"""
SELECT cmts_id, '{table}' AS lookup_table, count(*) AS readings, count(*) FILTER (orphan) AS orphan_readings,
       count(DISTINCT cm_mac) FILTER (orphan) AS orphan_modems
FROM (SELECT cmts_id, cm_mac, NOT EXISTS (FROM {table} t WHERE {join_condition}) AS orphan FROM cm_scq_up_day_facts r)
GROUP BY cmts_id
"""
    for table, join_condition in {
        "cm_status_day_facts": "t.ptime = r.ptime AND t.cm_mac = r.cm_mac",
        "cm_data_day_facts": "t.ptime = r.ptime AND t.cm_mac = r.cm_mac",
        "cm_attributes": "t.macaddr = r.cm_mac",
        "up_channel_config": "t.cmts_id = r.cmts_id AND t.channel_name = r.channel_name",
        "channel_to_cmts_fiber_node": "t.cmts_id = r.cmts_id AND t.channel_name = r.channel_name",
    }.items()
)

_CHANNEL_LISTS = """
SELECT fiber_node, cmts_id, list_sort(list_distinct(list(channel_name))) AS names
FROM channel_to_cmts_fiber_node
WHERE fiber_node IS NOT NULL AND cmts_id IS NOT NULL
GROUP BY fiber_node, cmts_id
"""

NODE_CHANNEL_SETS = f"""
SELECT fiber_node, cmts_id, coalesce(array_to_string(names, ','), '') AS channels, len(names) AS channel_count
FROM ({_CHANNEL_LISTS})
"""

NODE_CONSISTENCY_AUDIT = f"""
SELECT fiber_node, count(*) AS unique_cmts_ids, count(DISTINCT names) AS unique_channel_sets
FROM ({_CHANNEL_LISTS})
GROUP BY fiber_node
HAVING count(*) > 1
"""

NODE_MAP_RECONCILIATION = """
WITH plant AS (
    SELECT cmts_id, channel_name, fiber_node, max(last_update_time) AS confirmed, TRUE AS in_plant
    FROM channel_to_phy_fiber_node
    WHERE direction = 'UP' AND cmts_id || channel_name || fiber_node IS NOT NULL
    GROUP BY ALL
), own AS (
    SELECT DISTINCT *, TRUE AS in_cmts FROM channel_to_cmts_fiber_node WHERE COLUMNS(*) IS NOT NULL
)
SELECT cmts_id, channel_name, fiber_node,
       CASE WHEN in_plant AND in_cmts THEN 'both' WHEN in_plant THEN 'phy_only' ELSE 'cmts_only' END AS found_in,
       confirmed AS last_update_time,
       (confirmed < max(confirmed) OVER (PARTITION BY cmts_id, channel_name)) IS TRUE AS superseded
FROM plant FULL JOIN own USING (cmts_id, channel_name, fiber_node)
"""

SHARED_PLANT_SEGMENTS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM channel_to_cmts_fiber_node WHERE COLUMNS(*) IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.fiber_node AS a, b.fiber_node AS b FROM links a JOIN links b USING (cmts_id, channel_name)
), reach AS (
    SELECT a, b FROM neighbours
    UNION
    SELECT r.a, n.b FROM reach r JOIN neighbours n ON n.a = r.b
), segments AS (
    SELECT a AS fiber_node, min(b) AS segment_id FROM reach GROUP BY a
), sizes AS (
    SELECT segment_id, count(DISTINCT fiber_node) AS segment_nodes,
           count(DISTINCT (cmts_id, channel_name)) AS segment_channels, count(DISTINCT cmts_id) AS segment_cmts
    FROM segments JOIN links USING (fiber_node)
    GROUP BY segment_id
)
SELECT * FROM segments JOIN sizes USING (segment_id)
"""

NODE_LINEAGE = """
WITH RECURSIVE links AS (
    SELECT *, dense_rank() OVER (PARTITION BY cmts_id, channel_name ORDER BY last_update_time) AS turn,
           last_update_time = max(last_update_time) OVER (PARTITION BY cmts_id) AS fresh
    FROM channel_to_phy_fiber_node
    WHERE direction = 'UP' AND COLUMNS(*) IS NOT NULL
), retired AS (
    SELECT fiber_node AS old_node FROM links GROUP BY fiber_node HAVING NOT bool_or(fresh)
), steps AS (
    SELECT DISTINCT a.fiber_node AS a, b.fiber_node AS b
    FROM links a JOIN links b USING (cmts_id, channel_name)
    WHERE b.turn = a.turn + 1 AND a.fiber_node <> b.fiber_node AND a.fiber_node IN (FROM retired)
), walks AS (
    SELECT a, b, CAST(1 AS BIGINT) AS hops FROM steps
    UNION
    SELECT w.a, s.b, hops + 1 FROM walks w JOIN steps s ON s.a = w.b WHERE hops < (SELECT count(*) FROM retired)
)
SELECT old_node, b AS current_node, min(hops) AS hops
FROM retired LEFT JOIN (FROM walks WHERE b NOT IN (FROM retired)) ON a = old_node
GROUP BY ALL
"""

TOPOLOGY_GAP_REPAIR = f"""
WITH used AS (
    SELECT DISTINCT ptime, cm_mac, cmts_id, channel_name
    FROM ({TRUSTED_READINGS})
    WHERE cmts_id IS NOT NULL AND channel_name IS NOT NULL
), listed AS (
    SELECT *, 'service_group' AS gap FROM up_channel_config WHERE COLUMNS(*) IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'fiber_node' AS gap FROM channel_to_cmts_fiber_node WHERE COLUMNS(*) IS NOT NULL
), voters AS (
    FROM (SELECT *, unnest(['service_group', 'fiber_node']) AS gap FROM used)
    ANTI JOIN listed USING (cmts_id, channel_name, gap)
), winners AS (
    SELECT v.cmts_id, v.channel_name, v.gap, cable_mac, sg_id, fiber_node, count(DISTINCT v.cm_mac) AS votes,
           lead(count(DISTINCT v.cm_mac)) OVER best_first AS rival_votes
    FROM voters v
    JOIN used o ON (o.ptime, o.cm_mac, o.cmts_id) = (v.ptime, v.cm_mac, v.cmts_id)
    JOIN listed l ON (l.cmts_id, l.channel_name, l.gap) = (o.cmts_id, o.channel_name, v.gap)
    GROUP BY v.cmts_id, v.channel_name, v.gap, cable_mac, sg_id, fiber_node
    WINDOW best_first AS (
        PARTITION BY v.cmts_id, v.channel_name, v.gap
        ORDER BY count(DISTINCT v.cm_mac) DESC, cable_mac, sg_id, fiber_node
    )
    QUALIFY row_number() OVER best_first = 1
)
SELECT * REPLACE (coalesce(votes, 0) AS votes, coalesce(rival_votes, 0) AS rival_votes),
       coalesce(votes, 0) > greatest(rival_votes, modems / 2) AS accepted
FROM (SELECT cmts_id, channel_name, gap, count(DISTINCT cm_mac) AS modems FROM voters GROUP BY ALL)
LEFT JOIN winners USING (cmts_id, channel_name, gap)
"""
