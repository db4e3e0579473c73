"""DuckDB SQL reference queries for the ``ingest`` jobs."""

from hfc_analytics.plans.common_sql import DISTINCT_READINGS
from hfc_analytics.schemas import DATABASE_TABLES

CLEAN_READINGS_LOAD = f"""
SELECT * FROM ({DISTINCT_READINGS}) QUALIFY cm_mac IS NULL OR count(*) OVER (PARTITION BY ptime, cm_mac) <= 8
"""

READINGS_CSV_HANDOFF = "SELECT * FROM cm_scq_up_day_facts"

# A timestamp is valid if it round-trips unchanged through parsing and formatting.
_VALIDATED_LINES = r"""
SELECT *, CASE WHEN coalesce(raw_line, '') = '' THEN 'empty'
               WHEN raw_line = 'HUB_ID,CMTS_ID,CABLE_MAC,SCQAM_UTILIZATION,START_TIME' THEN 'header'
               WHEN len(f) <> 5 THEN 'field_count'
               WHEN length(f[5]) <> 19 OR f[5] LIKE '0000%'
                    OR strftime(TRY_CAST(f[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[5] THEN 'bad_time'
               WHEN f[4] <> '' AND NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
          END AS reason
FROM (SELECT *, string_split(raw_line, ',') AS f FROM down_feed_lines)
"""

FEED_LINES_QUARANTINE = (
    f"SELECT * EXCLUDE (f) FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"
)

FEED_LINES_INGEST = f"""
SELECT line_id, received_at, nullif(f[1], '') AS hub_id, nullif(f[2], '') AS cmts_id, nullif(f[3], '') AS cable_mac,
       TRY_CAST(f[4] AS DOUBLE) AS scqam_utilization, TRY_CAST(f[5] AS TIMESTAMP) AS start_time
FROM ({_VALIDATED_LINES})
WHERE reason IS NULL
"""

FEED_SAMPLE_UPSERT = f"""
SELECT cmts_id, cable_mac, start_time, hub_id, scqam_utilization, received_at, line_id,
       min(received_at) OVER (PARTITION BY cmts_id, cable_mac, start_time) AS first_received_at
FROM ({FEED_LINES_INGEST})
WHERE cmts_id IS NOT NULL AND cable_mac IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cmts_id, cable_mac, start_time ORDER BY received_at DESC, line_id DESC) = 1
"""

FEED_LATENESS = f"""
WITH lines AS (
    SELECT cmts_id, start_time, CAST(floor((epoch_us(received_at) - epoch_us(start_time)) / 1e6) AS BIGINT) AS delay,
           max(start_time) OVER (ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS newest
    FROM ({FEED_LINES_INGEST})
)
SELECT cmts_id, CAST(start_time AS DATE) AS sample_date, count(*) AS line_count,
       count(*) FILTER (start_time < newest - INTERVAL 14 MINUTES) AS behind_count,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM lines
GROUP BY ALL
"""

SPLIT_BY_DAY = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, day, count(*) AS row_count "
    f"FROM (SELECT CAST({table.time_column if table.is_dated else 'NULL'} AS DATE) AS day FROM {table.name}) "
    f"WHERE day IS NOT NULL OR NOT {table.is_dated} GROUP BY day"
    for table in DATABASE_TABLES
)
