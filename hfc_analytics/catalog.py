"""Registry of all jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hfc_analytics.plans import (
    audits,
    capacity,
    catch_up,
    congestion,
    extracts,
    feed,
    field_work,
    health,
    ingest,
    load,
    modem_health,
    node_reports,
    predictions,
    retention,
    subscribers,
)
from hfc_analytics.streaming import congestion as congestion_streams
from hfc_analytics.streaming import feed as feed_streams
from hfc_analytics.streaming import health as health_streams
from hfc_analytics.streaming import utilization as utilization_streams

_MODULES = (
    health,
    capacity,
    feed,
    catch_up,
    extracts,
    ingest,
    retention,
    audits,
    modem_health,
    node_reports,
    subscribers,
    load,
    congestion,
    predictions,
    field_work,
    feed_streams,
    utilization_streams,
    congestion_streams,
    health_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
