"""DuckDB SQL reference queries for the exact (non-approximate) ``load`` reports."""

from hfc_analytics.plans.common_sql import (
    DOWN_PEAKS,
    FINITE_DOWN_PEAKS,
    FINITE_UP_PEAKS,
    number,
    same,
)

HOURLY_PEAK_UTILIZATION = f"""
SELECT direction, hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS hour_start,
       max({number("scqam_utilization")}) AS peak_util, max(start_time) AS last_sample_time
FROM (SELECT 'UP' AS direction, * FROM up_sg_util_facts
      UNION ALL BY NAME
      SELECT 'DOWN' AS direction, * FROM down_sg_util_facts)
WHERE start_time IS NOT NULL
GROUP BY ALL
"""

BUSY_HOUR_PROFILE = f"""
WITH peaks AS (
    SELECT *, CASE WHEN isodow(hour_start) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type FROM ({DOWN_PEAKS})
), means AS (
    SELECT cmts_id, cable_mac, day_type, hour(hour_start) AS h, avg(peak) AS mean FROM peaks GROUP BY ALL
), extremes AS (
    SELECT cmts_id, cable_mac, day_type, first(h ORDER BY mean DESC, h) AS busy_hour, max(mean) AS busy_mean,
           first(h ORDER BY mean, h) AS quiet_hour, min(mean) AS quiet_mean
    FROM means
    GROUP BY ALL
), percentiles AS (
    SELECT cmts_id, cable_mac, day_type, quantile_cont(peak, 0.95) AS p95_peak FROM peaks GROUP BY ALL
)
SELECT * FROM extremes NATURAL JOIN percentiles
"""

UTILIZATION_ROLLUP = f"""
WITH rolled AS (
    SELECT direction, level, CAST(hour_start AS DATE) AS sample_date,
           CASE WHEN level <> 'network' THEN hub_id END AS hub_id, CASE WHEN level = 'cmts' THEN cmts_id END AS cmts_id,
           count(*) AS peak_count, count(*) FILTER (peak_util > 80) AS above_thresh,
           max(peak_util) AS max_peak, avg(peak_util) AS mean_peak
    FROM (SELECT *, unnest(['cmts', 'hub', 'network']) AS level FROM ({HOURLY_PEAK_UTILIZATION}))
    WHERE peak_util IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
SELECT a.*, b.mean_peak AS mean_peak_week_before
FROM rolled a
LEFT JOIN rolled b ON b.sample_date = a.sample_date - 7 AND {same("a", "b", "direction", "level", "hub_id", "cmts_id")}
"""

SATURATION_TREND = f"""
WITH daily AS (
    SELECT cmts_id, cable_mac, sg_id, CAST(hour_start AS DATE) AS day, max(peak) AS peak
    FROM ({FINITE_UP_PEAKS})
    GROUP BY ALL
), fits AS (
    SELECT cmts_id, cable_mac, sg_id, count(*) AS days, max(day) AS last_day,
           CASE WHEN abs(regr_slope(peak, x)) < 1e-9 THEN 0 ELSE regr_slope(peak, x) END AS slope_per_day,
           regr_intercept(peak, x) AS fitted_peak
    FROM (SELECT *, day - max(day) OVER (PARTITION BY cmts_id, cable_mac, sg_id) AS x FROM daily)
    GROUP BY ALL
)
SELECT *, CASE WHEN fitted_peak >= 80 THEN 0
               WHEN slope_per_day > 0 THEN (80 - fitted_peak) / slope_per_day END AS days_to_threshold
FROM fits
WHERE days >= 7
"""

UTILIZATION_ANOMALIES = f"""
WITH peaks AS (
    SELECT *, hour(hour_start) AS h, isodow(hour_start) > 5 AS weekend
    FROM ({FINITE_DOWN_PEAKS})
), usual AS (
    SELECT cmts_id, cable_mac, h, weekend, median(peak) AS usual_peak FROM peaks GROUP BY ALL HAVING count(*) >= 5
), spreads AS (
    SELECT cmts_id, cable_mac, h, weekend, usual_peak, median(abs(peak - usual_peak)) AS spread
    FROM peaks NATURAL JOIN usual
    GROUP BY ALL
)
SELECT cmts_id, cable_mac, hour_start, peak AS peak_util, usual_peak, spread,
       (peak - usual_peak) / greatest(spread, 1) AS deviation
FROM peaks NATURAL JOIN spreads
WHERE deviation > 6 OR deviation < -6
"""

SAMPLE_GAPS = """
WITH times AS (
    FROM (SELECT DISTINCT cmts_id, cable_mac, start_time FROM down_sg_util_facts) WHERE COLUMNS(*) IS NOT NULL
), steps AS (
    SELECT *, lead(start_time) OVER (PARTITION BY cmts_id, cable_mac ORDER BY start_time) AS next_time,
           max(start_time) OVER () AS newest
    FROM times
)
SELECT cmts_id, cable_mac, start_time AS gap_start, coalesce(next_time, newest) AS gap_end,
       (epoch_us(gap_end) - epoch_us(start_time)) // 1000000 AS gap_seconds, next_time IS NULL AS still_open
FROM steps
WHERE gap_seconds >= 1800
"""

# The sorted input values whose percentiles utilization_percentiles_approx estimates.
SORTED_SAMPLES = """
SELECT direction, CASE grouping(hub_id) WHEN 0 THEN 'hub' ELSE 'network' END AS level, hub_id,
       list(value ORDER BY value) AS sorted_values
FROM (SELECT 'UP' AS direction, hub_id, scqam_utilization AS value FROM up_sg_util_facts
      UNION ALL
      SELECT 'DOWN', hub_id, scqam_utilization FROM down_sg_util_facts)
WHERE NOT isnan(value)
GROUP BY GROUPING SETS ((direction, hub_id), (direction))
"""
