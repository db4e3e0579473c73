"""Source table schemas and key columns of the network topology.

A hub houses CMTS devices. A CMTS has MAC domains, a MAC domain has upstream service groups, and a group has
channels, which feed fiber nodes. Names repeat under different parents, so most keys are composite. The sources
declare no constraints: any column can be null, rows can be duplicated, and doubles can be NaN.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAC_DOMAIN_KEYS = ["cmts_id", "cable_mac"]
SERVICE_GROUP_KEYS = ["cmts_id", "cable_mac", "sg_id"]
CHANNEL_KEYS = ["cmts_id", "channel_name"]
NODE_KEYS = ["fiber_node", "cmts_id"]
MODEM_DAY_KEYS = ["ptime", "cm_mac"]
UPSTREAM_SERIES_KEYS = ["hub_id", *SERVICE_GROUP_KEYS]
DOWNSTREAM_SERIES_KEYS = ["hub_id", *MAC_DOMAIN_KEYS]

# Source types that may be cast to each declared type. Time zone-aware timestamps become session-local time.
_COMPATIBLE_TYPES = {
    "string": ("varchar", "char"),
    "bigint": ("int", "smallint", "tinyint"),
    "double": ("float", "decimal"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """A source table lacks a required column or stores it with the wrong type."""


@dataclass(frozen=True)
class SourceTable:
    """A source table's name and required columns."""

    name: str
    ddl: str

    @property
    def columns(self) -> dict[str, str]:
        """The declared type of each column, in order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def is_dated(self) -> bool:
        """Whether this is a fact table, with either daily rows or timestamped samples."""
        return "ptime" in self.columns or "start_time" in self.columns

    @property
    def day_column(self) -> str:
        """The partition column of a fact table, if it is partitioned by day."""
        return "ptime" if self.time_column == "ptime" else "sample_date"

    @property
    def time_column(self) -> str:
        """The date or timestamp column of a fact table. Raises ``ValueError`` for any other table."""
        for name in ("ptime", "start_time"):
            if name in self.columns:
                return name
        raise ValueError(f"Table {self.name} is not dated")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and cast it to the declared schema, dropping extra columns. Names are case-insensitive."""
        actual_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
        columns, errors = [], []
        for name, expected_type in self.columns.items():
            actual_name, actual_type = actual_columns.get(name, (None, None))
            if actual_name is None:
                errors.append(f"column {name} is missing")
            elif (actual_name, actual_type) == (name, expected_type):
                columns.append(name)
            elif actual_type.partition("(")[0] in (
                expected_type,
                *_COMPATIBLE_TYPES.get(expected_type, ()),
            ):
                columns.append(F.col(actual_name).cast(expected_type).alias(name))
            else:
                errors.append(f"column {name} is {actual_type}, not {expected_type}")
        if errors:
            raise SchemaError(f"Table {self.name}: {'; '.join(errors)}")
        return df.select(*columns)


READINGS = SourceTable(
    "cm_scq_up_day_facts",
    "ptime date, path_2 string, cmts_id string, cable_mac string, cm_mac string, channel_name string, "
    "cer_max double, ccer_max double, snr_min double, tx_max double, partial_service string",
)
STATUS = SourceTable(
    "cm_status_day_facts",
    "ptime date, cmts_id string, cm_mac string, online_count bigint, reset_counts bigint",
)
PROFILES = SourceTable(
    "cm_data_day_facts",
    "ptime date, cmts_id string, cable_mac string, cm_mac string, profile_max_bw_down bigint, profile_max_bw_up bigint",
)
ATTRIBUTES = SourceTable("cm_attributes", "macaddr string, base_capability string")
UP_SAMPLES = SourceTable(
    "up_sg_util_facts",
    "hub_id string, cmts_id string, cable_mac string, sg_id bigint, scqam_utilization double, start_time timestamp_ntz",
)
DOWN_SAMPLES = SourceTable(
    "down_sg_util_facts",
    "hub_id string, cmts_id string, cable_mac string, scqam_utilization double, start_time timestamp_ntz",
)
MINISLOTS = SourceTable(
    "up_util_facts",
    "ptime date, cmts_id string, cable_mac string, channel_name string, ms_utilization double",
)
UP_CHANNELS = SourceTable(
    "up_channel_config",
    "cmts_id string, cable_mac string, sg_id bigint, channel_name string",
)
DOWN_CHANNELS = SourceTable(
    "down_channel_config",
    "cmts_id string, cable_mac string, channel_name string, width bigint",
)
NODE_MAP = SourceTable(
    "channel_to_cmts_fiber_node",
    "cmts_id string, channel_name string, fiber_node string",
)
PLANT_MAP = SourceTable(
    "channel_to_phy_fiber_node",
    "cmts_id string, channel_name string, fiber_node string, direction string, last_update_time timestamp_ntz",
)
FEED_LINES = SourceTable(
    "down_feed_lines", "line_id bigint, received_at timestamp_ntz, raw_line string"
)

# The tables of the telemetry database. The feed lines are delivered separately as text.
DATABASE_TABLES = (
    READINGS,
    STATUS,
    PROFILES,
    ATTRIBUTES,
    UP_SAMPLES,
    DOWN_SAMPLES,
    MINISLOTS,
    UP_CHANNELS,
    DOWN_CHANNELS,
    NODE_MAP,
    PLANT_MAP,
)
