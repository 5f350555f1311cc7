"""Tests that values round-trip through every format and that overwrites replace only the intended data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from registry_mart import limits
from registry_mart.schemas import WAREHOUSE_SCHEMA, column_names
from registry_mart.session import create_local_dataframe, overridden
from registry_mart.sources import datasets, filesystem
from registry_mart.sources.csv_files import (
    read_csv_lines,
    csv_scan,
    csv_sink,
    read_report,
)
from registry_mart.sources.deliveries import ingest_deliveries, read_delivery_folder
from registry_mart.sources.versioned import BucketedTable, VersionedTable
from registry_mart.sources.warehouse import (
    JdbcTable,
    create_temp_warehouse_table,
    load_to_warehouse,
)
from tests.support.results import row_multiset, rows
from tests.support.runs import (
    get_data_file_mtimes,
    get_physical_plan,
    stopped_at,
    list_state_partitions,
)

HEADERS = {"state": "State", "model": "Model"}


def make_state_df(spark, *data):
    return create_local_dataframe(spark, data, "state string, n int")


@pytest.mark.parametrize(
    "content",
    [
        'State,Model\n01,"A, ""B"""\n ,\n',
        'State,Model\r\n01,"A, ""B"""\r\n ,""',
        '"MODEL","Colour (1-10)","state"\n"A, ""B""","red","01"\n\n"","blue"," "\n',
        '\ufeffState,Model\n01,"A, ""B""",surplus\n" "\n',
    ],
    ids=["plain", "crlf", "reordered", "ragged"],
)
@pytest.mark.parametrize("multiline", [False, True])
def test_csv_columns_are_selected_by_header(spark, tmp_path, content, multiline):
    (tmp_path / "in.csv").write_bytes(content.encode())
    assert rows(csv_scan(spark, str(tmp_path), HEADERS, multiline=multiline)) == [
        (" ", None),
        ("01", 'A, "B"'),
    ]
    data_lines_df = read_csv_lines(spark, str(tmp_path), HEADERS).filter(
        "kind = 'data'"
    )
    assert rows(data_lines_df, *HEADERS) == [(" ", None), ("01", 'A, "B"')]


def write_csv_with_edge_case_line(folder, tenth_line: str) -> list[tuple]:
    """Write a CSV file with the given edge case as its tenth data line, and return the other 999 rows."""
    valid_rows = [("AA", f"model {i}") for i in range(999)]
    lines = [",".join(row) for row in valid_rows]
    (folder / "in.csv").write_text(
        "\n".join(["State,Model", *lines[:9], tenth_line, *lines[9:]])
    )
    return valid_rows


@pytest.mark.parametrize(
    "tenth", ['ZZ,"BOLT', 'ZZ,19" rims,"BOLT', "   ", 'ZZ,19" rims']
)
def test_malformed_line_does_not_affect_other_rows_at_any_split_size(
    spark, tmp_path, tenth
):
    valid_rows = write_csv_with_edge_case_line(tmp_path, tenth)
    unsplit_rows = row_multiset(csv_scan(spark, str(tmp_path), HEADERS))
    assert sorted(row for row in unsplit_rows.elements() if row[0] != "ZZ") == sorted(
        valid_rows
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        split_df = csv_scan(spark, str(tmp_path), HEADERS)
        assert get_physical_plan(split_df).count(") Scan") == 1
        assert row_multiset(split_df) == unsplit_rows
        assert len(row_multiset(split_df.select(F.spark_partition_id()))) > 4


@pytest.mark.parametrize(
    "model",
    [
        "on two\nlines",
        "comma,\n",
        '\n"quoted"\n,\n',
        'a,\n,"\n\nb',
        "\r\n",
        'on one, "quoted" line',
    ],
)
def test_multiline_values_are_preserved_at_any_split_size(spark, tmp_path, model):
    escaped_model = model.replace('"', '""')
    (tmp_path / "in.csv").write_bytes(
        ("State,Model\n" + f'AA,"{escaped_model}"\nBB,19" rims\n' * 501).encode()
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = csv_scan(spark, str(tmp_path), HEADERS, multiline=True)
        assert row_multiset(df) == {("AA", model): 501, ("BB", '19" rims'): 501}


@pytest.mark.parametrize(
    "tenth", ['ZZ,"BOLT', 'ZZ,19" rims,"BOLT', 'ZZ,"', 'ZZ,"BOLT\nZZ,"ARC"']
)
def test_unclosed_quote_in_multiline_file_raises(spark, tmp_path, tenth):
    write_csv_with_edge_case_line(tmp_path, tenth)
    with pytest.raises(Exception, match="ends inside a quoted field|Unescaped quote"):
        csv_scan(spark, str(tmp_path), HEADERS, multiline=True).collect()


def test_oversized_delivery_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("registry_mart.sources.deliveries.LARGEST_DELIVERY_BYTES", 1000)
    write_csv_with_edge_case_line(tmp_path, "")
    with pytest.raises(ValueError, match="too large"):
        read_delivery_folder(spark, str(tmp_path))


def test_missing_header_raises_unless_optional(spark, tmp_path):
    (tmp_path / "in.csv").write_text("State\nAA\n")
    assert csv_scan(spark, str(tmp_path), HEADERS, optional=["model"]).columns == [
        "state"
    ]
    with pytest.raises(ValueError, match="Model"):
        csv_scan(spark, str(tmp_path), HEADERS)


def test_mixed_column_orders_fail_csv_scan_but_ingest_as_deliveries(spark, tmp_path):
    (tmp_path / "a.csv").write_text("State,Model\nAA,Bolt\n")
    (tmp_path / "b.csv").write_text("\ufeffModel,State\nArc,BB\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_scan(spark, str(tmp_path), HEADERS).collect()
    ingested_df = ingest_deliveries(
        read_delivery_folder(spark, str(tmp_path)), str(tmp_path / "rows")
    )
    assert rows(ingested_df, "state", "model") == [("AA", "Bolt"), ("BB", "Arc")]


@pytest.mark.parametrize("first", ["plain", "cr\rfirst", "crlf\r\nfirst", "#hash", " "])
def test_csv_report_round_trips_special_characters(spark, tmp_path, first):
    names = [
        first,
        None,
        " a ",
        'a,"b"',
        "a\\",
        '\\"',
        "two\nlines",
        "cr\r",
        "\ufeffÑ😀",
        "null",
        "\x00",
        "x" * 9000,
    ]
    report_df = create_local_dataframe(
        spark, [(name, i) for i, name in enumerate(names)], "city string, count int"
    )
    csv_sink(report_df.coalesce(1), str(tmp_path))
    assert row_multiset(
        read_report(spark, str(tmp_path), report_df.schema)
    ) == row_multiset(report_df)


@pytest.mark.parametrize(
    "states",
    [
        ["01", "2"],
        ["2020-01-01"],
        [None],
        ["1.50", None],
        [" ", "N/A", "a=b%20", "É"],
        [],
    ],
)
@pytest.mark.parametrize("declared", [True, False])
def test_state_partition_values_round_trip_as_strings(
    spark, tmp_path, states, declared
):
    df = make_state_df(spark, *((state, 1) for state in states))
    datasets.parquet_sink(df, str(tmp_path))
    stored_df = datasets.parquet_scan(
        spark, str(tmp_path), df.schema if declared else None
    )
    assert dict(stored_df.dtypes) == dict(df.dtypes)
    assert row_multiset(stored_df, "state", "n") == row_multiset(df)


def test_snapshot_overwrite_removes_stale_partitions(spark, tmp_path):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        datasets.parquet_sink(make_state_df(spark, ("AA", 1), ("BB", 2)), str(tmp_path))
        datasets.parquet_sink(make_state_df(spark, ("AA", 3)), str(tmp_path))
    assert list_state_partitions(tmp_path) == {"AA"}


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, tmp_path):
    datasets.parquet_sink(
        make_state_df(spark, ("AA", 1), ("BB", 2), ("N/A", 3), ("*", 4)), str(tmp_path)
    )
    unaffected_mtimes = get_data_file_mtimes(tmp_path / "state=BB")
    datasets.overwrite_partitions(
        make_state_df(spark, ("AA", 5)), str(tmp_path), "state", emptied=["N/A", "*"]
    )
    assert rows(datasets.parquet_scan(spark, str(tmp_path)), "state", "n") == [
        ("AA", 5),
        ("BB", 2),
    ]
    assert get_data_file_mtimes(tmp_path / "state=BB") == unaffected_mtimes


def test_scan_states_prunes_other_partitions(spark, tmp_path):
    datasets.parquet_sink(make_state_df(spark, ("01", 1), ("1", 2)), str(tmp_path))
    pruned_df = datasets.scan_states(spark, str(tmp_path), ["01"])
    for path in get_data_file_mtimes(tmp_path / "state=1"):
        path.write_text("corrupted on purpose for this test")
    assert rows(pruned_df, "state", "n") == [("01", 1)]


def test_write_splits_hot_state_across_tasks_and_limits_small_files(spark, tmp_path):
    state_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 100).cast("string")
    )
    datasets.parquet_sink(
        spark.range(0, 60_000, 1, 16).withColumn("state", state_col), str(tmp_path)
    )
    cores = spark.sparkContext.defaultParallelism
    assert len(get_data_file_mtimes(tmp_path / "state=hot")) >= min(cores // 3, 8)
    assert len(get_data_file_mtimes(tmp_path)) < 101 + cores


@pytest.mark.parametrize("value", ["id", "0"], ids=["different", "copies"])
def test_repartition_balances_hot_state_from_single_input_partition(spark, value):
    input_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "if(id % 10 = 0, 'small', 'hot') AS state", f"{value} AS n"
    )
    repartitioned_df = datasets.repartition_for_write(input_df)
    partition_sizes = row_multiset(repartitioned_df.select(F.spark_partition_id()))
    assert (
        max(partition_sizes.values())
        < 2 * 40_000 / spark.sparkContext.defaultParallelism
    )
    assert row_multiset(repartitioned_df) == row_multiset(input_df)


def test_large_row_count_uses_more_range_partitions_than_cores(spark):
    input_df = spark.range(40_000).selectExpr("string(id % 3) AS state", "id")
    with overridden(spark, {limits.TASK_SORT_ROWS.setting: "1000"}):
        repartitioned_df = datasets.repartition_for_write(input_df, row_count=40_000)
    assert (
        max(row_multiset(repartitioned_df.select(F.spark_partition_id())).values())
        < 2000
    )
    assert row_multiset(repartitioned_df) == row_multiset(input_df)


def test_csv_line_is_parsed_once_with_multi_column_filter(spark, tmp_path):
    (tmp_path / "a.csv").write_text('A,B,C\n1,"x,""y""",z\n2,"",z\n3,x,z\n4,x\n')
    lines_df = read_csv_lines(spark, str(tmp_path), {"a": "A", "b": "B", "c": "C"})
    complete_df = lines_df.filter("kind = 'data'").dropna().select("a", "b", "c")
    assert get_physical_plan(complete_df).count("regexp_extract_all(") == 1
    assert rows(complete_df) == [("1", 'x,"y"', "z"), ("3", "x", "z")]


def test_large_input_is_rebalanced_without_sampling(spark):
    with overridden(spark, {limits.SAMPLED_BYTES_PER_CORE.setting: "0"}):
        assert "REBALANCE_PARTITIONS_BY_COL" in get_physical_plan(
            datasets.repartition_for_write(make_state_df(spark, ("AA", 1)))
        )


def test_interrupted_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "state string, n int")
    assert table.read().isEmpty()
    table.write(make_state_df(spark, ("AA", 1)))
    with stopped_at("registry_mart.sources.filesystem.move"):
        table.write(make_state_df(spark, ("XX", 0)))
    for _ in range(2):
        table.write(table.read().withColumn("n", F.col("n") * 10))
    assert rows(table.read()) == [("AA", 100)]


def test_finds_last_numbered_marker_file(spark, tmp_path):
    for marker_count in range(10):
        assert (
            filesystem.find_last_file_number(spark, str(tmp_path / "versions"))
            == marker_count
        )
        filesystem.write_marker(
            spark, str(tmp_path / "versions"), str(marker_count + 1)
        )


def test_join_does_not_shuffle_bucketed_table(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "it's 100% odd"), "id bigint", key="id")
    for size in (300, 200, 100):
        table.write(spark.range(size))
    with overridden(spark, {"spark.sql.shuffle.partitions": "20"}):
        unmatched_df = table.read().join(
            spark.range(98).hint("merge"), "id", "left_anti"
        )
        assert get_physical_plan(unmatched_df).count(") Exchange") == 1
        assert rows(unmatched_df) == [(98,), (99,)]
    assert not spark.catalog.listTables(pattern="bucketed*")


def warehouse_rows(spark, state):
    """Return a single-row DataFrame with all warehouse columns in reverse order, plus one extra column."""
    null_columns = {
        name: F.lit(None) for name in reversed(column_names(WAREHOUSE_SCHEMA))
    }
    return spark.range(1).withColumns(
        {**null_columns, "state": F.lit(state), "fuel": F.lit("Electric")}
    )


def test_warehouse_load_matches_columns_by_name(spark):
    target = create_temp_warehouse_table(spark)
    for _ in range(2):
        load_to_warehouse(warehouse_rows(spark, "01"), target)
    assert rows(target.read(spark), "state", "fuel") == [("01", "Electric")] * 2
    load_to_warehouse(warehouse_rows(spark, "BB"), target, "overwrite")
    with pytest.raises(ValueError, match="fuel"):
        load_to_warehouse(warehouse_rows(spark, "CC").drop("fuel"), target, "overwrite")
    with pytest.raises(ValueError, match="mode"):
        load_to_warehouse(warehouse_rows(spark, "CC"), target, "ignore")
    assert rows(target.read(spark), "state") == [("BB",)]


@pytest.fixture
def database(spark, monkeypatch):
    """Mock a JDBC database whose table has one row. The URL and password are dummy values."""
    table = JdbcTable(
        "jdbc:example://warehouse.invalid/db",
        "vehicles",
        {"password": "made-up"},
        connections=4,
    )
    fake_db = SimpleNamespace(
        table=table, rows=[("Hybrid", "AA")], options={}, commits_per_task=1
    )

    def fake_read_jdbc(reader, url, name, properties):
        if "COUNT(*)" in name:
            return create_local_dataframe(spark, [(len(fake_db.rows),)], "N bigint")
        return create_local_dataframe(spark, fake_db.rows, "FUEL string, STATE string")

    def fake_write_jdbc(writer, url, name, mode, properties):
        fake_db.rows = (fake_db.rows if mode == "append" else []) + rows(
            writer._df
        ) * fake_db.commits_per_task
        fake_db.options = properties

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read_jdbc)
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write_jdbc)
    return fake_db


@pytest.mark.parametrize(
    "mode, kept", [("append", [("Hybrid", "AA")]), ("overwrite", [])]
)
def test_jdbc_load_never_drops_table_and_limits_connections(
    spark, database, mode, kept
):
    load_to_warehouse(warehouse_rows(spark, "01"), database.table, mode)
    assert database.rows == [*kept, ("Electric", "01")]
    assert (
        database.options.items()
        >= {"truncate": "true", "numPartitions": "4", "password": "made-up"}.items()
    )
    assert "made-up" not in repr(database.table)


def test_jdbc_load_fails_when_task_retry_commits_duplicates(spark, database):
    database.commits_per_task = 2
    with pytest.raises(
        RuntimeError, match="has 2 rows after the load, but should have 1"
    ):
        load_to_warehouse(warehouse_rows(spark, "01"), database.table, "overwrite")
