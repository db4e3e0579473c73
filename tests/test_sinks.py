"""Tests for CSV round trips and table consistency after failed writes."""

from datetime import date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.filesystem import FileSystemPath
from hfc_analytics.sinks.csv_files import read_csv, write_csv
from hfc_analytics.sinks.parquet_tables import DayPartitionedTable
from tests.support import INF, NAN, assert_rows_equal, create_df, jan

SCHEMA = "ptime date, value bigint"

# Synthetic strings that exercise CSV quoting, escaping and null handling.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    '"',
    '""',
    "\\",
    '\\"',
    "a\\",
    ",",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "\x00",
    "\ufeff",
]
EDGE_CASE_STRING_PAIRS = [
    first + second for first in EDGE_CASE_STRINGS for second in EDGE_CASE_STRINGS
]
texts = st.none() | st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=4
).map("".join)
records = st.tuples(
    texts,
    st.none() | st.floats(),
    st.none() | st.dates(),
    st.none() | st.datetimes(),
    texts,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(records, min_size=30, max_size=60))
@example(
    rows=[
        (text, NAN, date.min, datetime(2023, 3, 12, 2, 30, 0, 1), text)
        for text in EDGE_CASE_STRING_PAIRS
    ]
)
@example(
    rows=[
        (None,) * 5,
        ("first", -INF, date(1582, 10, 10), datetime.max, "last"),
        ("", -0.0, None, None, ""),
    ]
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    input_df = create_df(
        spark,
        "first string, number double, day date, time timestamp_ntz, last string",
        rows,
    )
    actual_rows = write_csv(
        input_df, f"{tmp_path_factory.mktemp('csv')}/rows"
    ).collect()
    assert len(actual_rows) == len(rows)
    assert sorted(map(repr, actual_rows)) == sorted(map(repr, input_df.collect()))


@pytest.mark.parametrize(
    "content", ["ptime,value\n2024-01-30,many\n", "value,ptime\n2024-01-30,1\n"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match="rows.csv"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def inject_task_failure(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "value",
        F.when(F.col("value") == 3, F.raise_error("task failed")).otherwise(
            F.col("value")
        ),
    )


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), SCHEMA, "ptime")
    table.replace_days(create_df(spark, SCHEMA, [(jan(1), 1)]), [jan(1)])
    with pytest.raises(Exception, match="task failed"):
        table.replace_days(
            inject_task_failure(
                create_df(spark, SCHEMA, [(jan(1), 2), (jan(2), 3)]).repartition(2)
            ),
            [jan(2)],
        )
    assert table.days() == {jan(1)}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("ptime", "value"), [(jan(1), 1)]
    )


def test_append_does_not_commit_temporary_files_from_killed_write(spark, tmp_path):
    df = create_df(spark, SCHEMA, [(jan(1), 1)])
    df.write.partitionBy("ptime").parquet(
        f"{tmp_path}/_temporary/0/task_202401010000_0001_m_000000"
    )
    table = DayPartitionedTable(spark, str(tmp_path), SCHEMA, "ptime")
    table.append_missing(df)
    assert_rows_equal(table.read(), df)


def test_commit_file_is_never_overwritten(spark, tmp_path):
    commit_path = FileSystemPath(spark, f"{tmp_path}/commit.json")
    commit_path.create_text("fírst")
    with pytest.raises(FileExistsError):
        commit_path.create_text("second")
    assert commit_path.read_text() == "fírst"
