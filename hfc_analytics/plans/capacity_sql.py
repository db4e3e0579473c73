"""DuckDB reference queries for the ``capacity`` jobs, covering the weeks of January 2024."""

from hfc_analytics.operators.documents import CAPACITY_FIGURES, FILLABLE_FIGURES
from hfc_analytics.periods import Period, weeks_starting_between
from hfc_analytics.plans import extracts_sql
from hfc_analytics.plans.common_sql import FIRST_WEEK_START, WEEK_END, WEEK_START, same
from hfc_analytics.schemas import MAC_DOMAIN_KEYS, SERVICE_GROUP_KEYS


def _wide_table_sql(week: Period) -> str:
    return f"""
WITH modems AS ({extracts_sql.service_group_modems(week.end)})
SELECT DATE '{week.start.date()}' AS week_start, u.*,
       d.hub_id AS ds_hub_id, ds_max_util, ds_avg_util, ds_above_thresh, ds_total_count, d.iso_time_s AS ds_iso_time_s,
       ds_mix_profile, us_mix_profile, cm_count,
       (SELECT max(x.ds_modem_count) FROM modems x WHERE {same("u", "x", *MAC_DOMAIN_KEYS)}) AS ds_modem_count,
       c.ds_chcount, fiber_node, us_chcount, us_modem_count, docsis20_cm_count, docsis30_cm_count, docsis31_cm_count,
       m.sg_size, ms_utilization
FROM ({extracts_sql.upstream_utilization(week.start, week.end)}) u
LEFT JOIN ({extracts_sql.downstream_utilization(week.start, week.end)}) d ON {same("u", "d", *MAC_DOMAIN_KEYS)}
LEFT JOIN ({extracts_sql.profile_mix(week.end)}) p ON {same("u", "p", *MAC_DOMAIN_KEYS)}
LEFT JOIN ({extracts_sql.DOWNSTREAM_CHANNEL_COUNT}) c ON {same("u", "c", *MAC_DOMAIN_KEYS)}
LEFT JOIN ({extracts_sql.SERVICE_GROUP_TOPOLOGY}) t ON {same("u", "t", *SERVICE_GROUP_KEYS)}
LEFT JOIN ({extracts_sql.CHANNEL_INVENTORY}) i ON {same("u", "i", *SERVICE_GROUP_KEYS)}
LEFT JOIN modems m ON {same("u", "m", *SERVICE_GROUP_KEYS)}
LEFT JOIN ({extracts_sql.service_group_minislot_peak(week.start, week.end)}) s ON {same("u", "s", *SERVICE_GROUP_KEYS)}
"""


def capacity_documents(week: Period) -> str:
    """Build the query for the given week's capacity documents."""
    truncated_metrics = ", ".join(
        f"TRY_CAST(trunc({metric}) AS BIGINT) AS {metric}"
        for metric in CAPACITY_FIGURES
    )
    max_abs_metric = (
        f"greatest({', '.join(f'abs(w.{metric})' for metric in CAPACITY_FIGURES)})"
    )
    return f"""
SELECT week_start, strftime(week_start + 1, '%Y-%m-%dT00:00:00Z') AS doc_timestamp, '1' AS doc_version,
       'up-sg-util-facts' AS doc_type, hub_id, cmts_id, cable_mac, sg_id, ds_hub_id,
       cmts_id || ' ' || cable_mac AS g_dsg, g_dsg || ' ' || sg_id AS g_usg, doc_timestamp AS iso_time_s, fiber_node,
       {truncated_metrics}
FROM ({_wide_table_sql(week)}) w
WHERE fiber_node IS NOT NULL AND {max_abs_metric} < pow(2, 63)
"""


CAPACITY_ENRICHED = _wide_table_sql(Period(WEEK_START, WEEK_END))

CAPACITY_REPORT_WEEKLY = f"SELECT * EXCLUDE (week_start) FROM ({capacity_documents(Period(WEEK_START, WEEK_END))})"

CAPACITY_REPORT_BACKFILL = " UNION ALL ".join(
    map(capacity_documents, weeks_starting_between(FIRST_WEEK_START, WEEK_START))
)

CAPACITY_REPORT_FILLED = f"""
SELECT hub_id, cmts_id, cable_mac, sg_id, ds_hub_id, fiber_node,
       {", ".join(f"coalesce(d.{metric}, 0) AS {metric}" for metric in FILLABLE_FIGURES)}, us_chcount, ds_chcount,
       {" + ".join(f"CAST(d.{metric} IS NULL AS BIGINT)" for metric in FILLABLE_FIGURES)} AS filled_count
FROM ({CAPACITY_REPORT_WEEKLY}) d
"""

UNREPORTED_SERVICE_GROUPS = f"""
WITH configured AS (SELECT cmts_id, cable_mac, sg_id FROM up_channel_config),
sampled AS (SELECT cmts_id, cable_mac, sg_id FROM ({extracts_sql.UPSTREAM_UTILIZATION})),
placed AS (SELECT cmts_id, cable_mac, sg_id FROM ({extracts_sql.SERVICE_GROUP_TOPOLOGY}) WHERE fiber_node IS NOT NULL),
reported AS (SELECT cmts_id, cable_mac, sg_id FROM ({CAPACITY_REPORT_WEEKLY}))
SELECT *, 'no_samples' AS reason FROM (FROM configured EXCEPT FROM sampled)
UNION ALL
SELECT *, 'not_configured' FROM (FROM sampled EXCEPT FROM configured)
UNION ALL
SELECT *, 'no_node' FROM ((FROM sampled INTERSECT FROM configured) EXCEPT FROM placed)
UNION ALL
SELECT *, 'oversized_figures' FROM ((FROM sampled INTERSECT FROM placed) EXCEPT FROM reported)
"""
