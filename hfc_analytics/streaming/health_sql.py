"""DuckDB reference queries for the output of the ``health`` streams after all input is processed."""

from hfc_analytics.plans.health_sql import NODE_HEALTH_BACKFILL
from hfc_analytics.plans.modem_health_sql import CLONED_MODEMS

CLONE_ALERT_STREAM = f"SELECT ptime, cm_mac FROM ({CLONED_MODEMS})"

NODE_HEALTH_STREAM = f"""
SELECT * EXCLUDE (critical_rate, warning_rate, node_size_amplified) FROM ({NODE_HEALTH_BACKFILL})
"""
