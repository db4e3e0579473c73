"""Tests for source schema validation and JDBC reads."""

import uuid
from dataclasses import replace

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hfc_analytics.plans import audits
from hfc_analytics.schemas import (
    ATTRIBUTES,
    DOWN_SAMPLES,
    MINISLOTS,
    STATUS,
    SchemaError,
)
from hfc_analytics.sources.database import Database
from hfc_analytics.sources.dialects import MYSQL, POSTGRESQL, get_dialect
from hfc_analytics.sources.tables import get_latest_time, read_table, stream_table
from tests.database import make_database
from tests.support import (
    assert_rows_equal,
    create_df,
    jan,
    make_source,
    get_physical_plan,
    rows_moved,
)

EDGE_CASE_STRINGS = ["", " ", None, "Ünï'\"\\\n", "x" * 40_000]
MINISLOT_ROWS = [
    (day, text, text, "us1", 0.1)
    for day in (None, *map(jan, range(20, 31)))
    for text in EDGE_CASE_STRINGS
] * 2
SAMPLE_TIMES = [
    jan(21, "23:59:59.999999"),
    jan(22, "00:00"),
    jan(29, "23:59:59.999999"),
    jan(30, "00:00"),
    None,
]
SAMPLE_ROWS = [("h", "c", "m", 5.0, timestamp) for timestamp in SAMPLE_TIMES]


@pytest.fixture(scope="module")
def database_url(spark):
    """Create an in-memory Derby database with two fact tables in the Spark JVM and return its JDBC URL."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for table, rows in ((MINISLOTS, MINISLOT_ROWS), (DOWN_SAMPLES, SAMPLE_ROWS)):
        df = create_df(spark, table, rows).toDF(*map(str.upper, table.columns))
        df.write.jdbc(f"{url};create=true", table.name.upper())
    return url


def test_conform_accepts_extra_columns_uppercase_names_and_narrower_types(spark):
    input_df = spark.sql(
        "SELECT 1 AS extra, 3 AS RESET_COUNTS, 96S AS Online_Count, 'a' AS CM_MAC, 'c' AS cmts_id"
    )
    conformed_df = STATUS.conform(input_df.withColumn("PTIME", F.lit(jan(30))))
    assert dict(conformed_df.dtypes) == STATUS.columns
    assert_rows_equal(conformed_df, [(jan(30), "c", "a", 96, 3)])


def test_validation_error_reports_table_and_invalid_columns(spark, tmp_path):
    source = make_source(tmp_path, {})
    invalid_df = create_df(
        spark, "ptime string, cmts_id string, cm_mac string, online_count bigint", []
    )
    invalid_df.write.parquet(f"{source}/{STATUS.name}.parquet", mode="overwrite")
    with pytest.raises(
        SchemaError,
        match=f"{STATUS.name}.*ptime is string, not date.*reset_counts is missing",
    ):
        audits.source_validation(spark, source)


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    create_df(spark, DOWN_SAMPLES, SAMPLE_ROWS).drop("hub_id").write.parquet(
        f"{tmp_path}/{DOWN_SAMPLES.name}.parquet"
    )
    with pytest.raises(SchemaError, match="hub_id is missing"):
        stream_table(spark, str(tmp_path), DOWN_SAMPLES)


def test_date_range_filter_is_pushed_down_to_database(spark, database_url):
    df = Database(database_url, max_connections=2).read_dates(
        spark, MINISLOTS, jan(22), jan(29)
    )
    assert df.rdd.getNumPartitions() == 2
    assert (
        "*GreaterThanOrEqual(PTIME,2024-01-22), *LessThan(PTIME,2024-01-26)"
        in get_physical_plan(df)
    )
    assert (
        "*GreaterThanOrEqual(PTIME,2024-01-26), *LessThan(PTIME,2024-01-30)"
        in get_physical_plan(df)
    )


@pytest.mark.parametrize("dialect", [MYSQL, POSTGRESQL])
@pytest.mark.parametrize("collation", ["", "COLLATE NOCASE"])
@settings(deadline=None, max_examples=25)
@given(
    keys=st.lists(st.none() | st.text("aAbB1-' \\", max_size=2)),
    parts=st.integers(1, 9),
)
def test_hash_splits_match_each_row_exactly_once_in_any_collation(
    keys, parts, collation, dialect
):
    predicates = dialect.hash_splits(["key", "reverse(key)"], parts)
    with duckdb.connect() as conn:
        conn.execute(
            "CREATE MACRO crc32(text) AS length(text) * (hash(text) % 2147483648)"
        )
        conn.execute(
            "CREATE MACRO hashtext(text) AS CAST(crc32(text) - 2147483648 AS INTEGER)"
        )
        conn.execute(f"CREATE TABLE facts (key VARCHAR {collation})")
        conn.execute("INSERT INTO facts SELECT unnest(?)", [[*keys, None]])
        actual_rows = [
            row
            for predicate in predicates
            for row in conn.sql(f"FROM facts WHERE {predicate}").fetchall()
        ]
    assert len(predicates) == parts
    assert_rows_equal(actual_rows, [(key,) for key in [*keys, None]])


def test_jdbc_url_determines_identifier_quoting():
    quoted = [
        get_dialect(f"jdbc:{subprotocol}:telemetry").quoted('a`"')
        for subprotocol in ("mysql", "postgresql", "derby")
    ]
    assert quoted == ['`a``"`', '"a`"""', '"a`"""']


def test_full_and_single_day_reads_partition_single_cmts_without_querying_keys(spark):
    names = (None, "", " ", "it's", *(f"Cable-{i}" for i in range(16)))
    minislot_rows = [
        (jan(day), "c", name, None, 0.1) for day in (21, 22) for name in names
    ]
    attribute_rows = [
        (mac, "docsis31")
        for mac in (None, *(f"02:00:00:01:02:{octet:02x}" for octet in range(20)))
    ]
    database = Database(
        make_database(spark, {MINISLOTS: minislot_rows, ATTRIBUTES: attribute_rows}),
        max_connections=4,
    )
    with rows_moved(spark) as row_counts:
        read_table(spark, database, MINISLOTS)
    assert row_counts["read"] == 0
    assert_rows_equal(
        read_table(spark, replace(database, max_connections=1), MINISLOTS),
        minislot_rows,
    )

    for df, expected_rows in (
        (read_table(spark, database, MINISLOTS), minislot_rows),
        (read_table(spark, database, ATTRIBUTES), attribute_rows),
        (database.read_dates(spark, MINISLOTS, jan(22), jan(22)), minislot_rows[20:]),
    ):
        assert len(set(df.select(F.spark_partition_id()).collect())) == 4
        assert_rows_equal(df, expected_rows)
    assert get_latest_time(spark, database, MINISLOTS) == jan(22)


def test_database_repr_hides_credentials():
    # The URL and password are dummy test values.
    assert "made-up" not in repr(
        Database("jdbc:mysql://db.example/?password=made-up", {"password": "made-up"})
    )
