"""Tests for CSV exports, the feature CSV, JSON files, keyed tables and the scratch directory."""

from types import SimpleNamespace

import pytest

from shelfcast.plans import loading
from shelfcast.session import fallback_options
from shelfcast.sources import csv_exports, journal, layers
from shelfcast.sources.feature_csv import read_feature_csv, write_feature_csv
from shelfcast.sources.journal import CommitLog
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.range_contract import (
    Bounds,
    RangeContract,
    read_contract,
    write_contract,
)
from shelfcast.sources.schemas import ADJUSTMENTS, EXPORT_FILES, MOVEMENT
from shelfcast.sources.scratch import get_scratch_folder
from tests.support import (
    Stopped,
    append_input_file,
    create_df,
    create_input_df,
    to_sorted_rows,
    stop,
)

# Synthetic exports with deliberately inconsistent formatting and malformed lines.
WASTE_FILES = {
    "plain.csv": (
        "TimeStamp,ItemDescription,AdjustmentAmount\n"
        "01/02/2020, RYE ,-1.5e1\n"
        "\n"
        'NA,"PIZZA 12"", LARGE","NaN"\n'
        'soon,BAGUETTE 24",.5\n'
        "TimeStamp,ItemDescription,AdjustmentAmount\n"
        "01/02/2020,RYE\n"
        "01/02/2020,RYE,1,1\n"
        '01/02/2020,"RYE,1\n'
        "01/02/2020,RYE, 1\n"
        "01/02/2020,RYE,Infinity\n"
    ),
    "store 7+8 %.csv": (
        f"{csv_exports.BYTE_ORDER_MARK}AdjustmentAmount,Remark,ItemDescription,Timestamp\r\n"
        '0,"ok, checked",柚子,01/02/2020\r\n'
        '0,"ok, checked",柚子,01/02/2020'
    ),
    "header_only.csv": "TimeStamp,ItemDescription,AdjustmentAmount",
}
EXPECTED_WASTE_RECORDS = [
    ("plain.csv", " RYE ", "01/02/2020", -15.0),
    ("plain.csv", 'BAGUETTE 24"', "soon", 0.5),
    ("plain.csv", 'PIZZA 12", LARGE', None, None),
    ("store 7+8 %.csv", "柚子", None, 0.0),
    ("store 7+8 %.csv", "柚子", None, 0.0),
]
MALFORMED_WASTE_LINES = [
    ("plain.csv", '01/02/2020,"RYE,1', "broken quotes"),
    ("plain.csv", "01/02/2020,RYE", "too few fields"),
    ("plain.csv", "01/02/2020,RYE, 1", "bad number in AdjustmentAmount"),
    ("plain.csv", "01/02/2020,RYE,1,1", "too many fields"),
    ("plain.csv", "01/02/2020,RYE,Infinity", "bad number in AdjustmentAmount"),
    (
        "plain.csv",
        "TimeStamp,ItemDescription,AdjustmentAmount",
        "bad number in AdjustmentAmount",
    ),
]
WASTE_ARCHIVE = [
    {"file_name": name, "source_name": ADJUSTMENTS, "csv_text": text}
    for name, text in WASTE_FILES.items()
]


@pytest.mark.parametrize("origin", ["folder", "archive"])
def test_ingest_maps_columns_by_header_and_quarantines_malformed_lines(
    spark, tmp_path, origin
):
    append_input_file(
        tmp_path, EXPORT_FILES, WASTE_ARCHIVE if origin == "archive" else []
    )
    (tmp_path / "csv").mkdir()
    for name, text in WASTE_FILES.items():
        (tmp_path / "csv" / name).write_bytes(text.encode())
    csv_dir = f"{tmp_path}/csv" if origin == "folder" else None

    for _ in range(2):
        records_df = loading.ingest_adjustment_files(
            spark, str(tmp_path), csv_dir=csv_dir, output_dir=f"{tmp_path}/out"
        )

    assert to_sorted_rows(records_df) == EXPECTED_WASTE_RECORDS
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/{ADJUSTMENTS}")
    assert to_sorted_rows(quarantine_df) == MALFORMED_WASTE_LINES


def test_archived_files_parse_identically_without_extraction(spark):
    archive_df = create_input_df(spark, EXPORT_FILES, WASTE_ARCHIVE).select(
        "file_name", "csv_text"
    )
    parsed_df = csv_exports.parse_lines(
        csv_exports.explode_archived_files(archive_df), ADJUSTMENTS
    )
    assert (
        to_sorted_rows(csv_exports.get_valid_records(parsed_df))
        == EXPECTED_WASTE_RECORDS
    )
    assert (
        to_sorted_rows(csv_exports.get_invalid_lines(parsed_df))
        == MALFORMED_WASTE_LINES
    )


def test_parser_rejects_invalid_integers_and_accepts_boolean_flags(spark):
    lines = [
        "+1,TRUE,7",
        "2,false,NULL",
        "3,maybe,7",
        "4,1,2147483648",
        "5.0,1,7",
        "6,1,true",
    ]
    text = "\n".join(["ID,OnPromotion,hrs", *lines])
    archive_df = create_df(
        spark, "file_name string, csv_text string", [("sales.csv", text)]
    )
    parsed_df = csv_exports.parse_lines(
        csv_exports.explode_archived_files(archive_df), MOVEMENT
    )
    records_df = csv_exports.get_valid_records(parsed_df).select(
        "movement_id", "on_promotion", "hrs"
    )
    assert to_sorted_rows(records_df) == [(1, 1, 7), (2, 0, None)]


def test_large_export_is_read_in_multiple_partitions(spark, tmp_path):
    lines = [
        "AdjustmentAmount,ItemDescription",
        *(f"{i},ITEM {i}" for i in range(5000)),
    ]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    with fallback_options(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        with_headers_df = csv_exports.attach_headers(
            csv_exports.read_lines(spark.read, str(tmp_path))
        )
        parsed_df = csv_exports.parse_lines(with_headers_df, ADJUSTMENTS)
        assert parsed_df.rdd.getNumPartitions() > 10
        records_df = csv_exports.get_valid_records(parsed_df).select(
            "adjustment_amount", "item_description"
        )
        assert to_sorted_rows(records_df) == [(i, f"ITEM {i}") for i in range(5000)]
        assert to_sorted_rows(csv_exports.get_invalid_lines(parsed_df)) == []


def test_ingest_preserves_arbitrary_file_names(spark, tmp_path):
    names = ["", "../a/b=c", "x" * 300]
    text = "AdjustmentAmount\n1"
    archive_rows = [
        {"file_name": name, "source_name": ADJUSTMENTS, "csv_text": text}
        for name in names
    ]
    append_input_file(tmp_path, EXPORT_FILES, archive_rows)
    records_df = loading.ingest_adjustment_files(spark, str(tmp_path))
    assert to_sorted_rows(records_df.select("file_name")) == list(zip(names))


def test_large_feature_csv_is_read_in_multiple_partitions(spark, tmp_path):
    df = create_df(
        spark, "item_description string", [(f"line\n{i}",) for i in range(5000)]
    )
    write_feature_csv(df.coalesce(1), str(tmp_path))
    with fallback_options(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        loaded_df = read_feature_csv(spark, str(tmp_path))
        assert loaded_df.rdd.getNumPartitions() > 10
        assert to_sorted_rows(loaded_df) == to_sorted_rows(df)


def test_external_feature_csv_with_line_breaks_requires_multi_line(spark, tmp_path):
    (tmp_path / "features.csv").write_text(
        'item_description,SalesSuccess\n"two\nlines",1\n'
    )
    df = read_feature_csv(spark, str(tmp_path), multi_line=True)
    assert (df.columns[1], to_sorted_rows(df)) == ("sales_success", [("two\nlines", 1)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_feature_csv(spark, str(tmp_path)).collect()


def test_feature_csv_round_trips_arbitrary_item_descriptions(spark, tmp_path):
    descriptions = [
        "007",
        "",
        " ",
        " padded ",
        '12", thin',
        '"',
        "a\\",
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
    ]
    descriptions += [
        "#1",
        "NA",
        "null",
        "item_description",
        "柚子\tcrêpes",
        "long " * 5000,
        None,
    ]
    rows = [
        (description, 0.1 + i * 1e15, i % 2)
        for i, description in enumerate(descriptions)
    ]
    schema = "item_description string, quantity_sold_week1 double, sales_success int"
    df = create_df(spark, schema, rows).repartition(3)
    write_feature_csv(df, str(tmp_path))
    assert to_sorted_rows(read_feature_csv(spark, str(tmp_path))) == to_sorted_rows(df)


def test_extra_csv_columns_are_inferred_as_double_only_if_all_values_are_numeric(
    spark, tmp_path
):
    (tmp_path / "features.csv").write_bytes(b"list.price,note\r\n1.5,7\r\n,seven\r\n")
    df = read_feature_csv(spark, str(tmp_path))
    assert df.dtypes == [("list.price", "double"), ("note", "string")]
    assert to_sorted_rows(df) == [(1.5, "7"), (None, "seven")]


def test_range_contract_round_trips_and_overwrites_existing_file(spark, tmp_path):
    path = f"{tmp_path}/contract.json"
    write_contract(spark, RangeContract({"old": Bounds(0, 1)}), path)
    contract = RangeContract({"quantity_sold_week1": Bounds(-0.1 - 0.2, 1e300)})
    write_contract(spark, contract, path)
    assert read_contract(spark, path) == contract


def test_commit_log_reads_latest_entry_and_rejects_stale_writer(spark, tmp_path):
    stale_log = CommitLog(spark, str(tmp_path))
    for number in range(12):
        CommitLog(spark, str(tmp_path)).publish({"number": number})
        assert CommitLog(spark, str(tmp_path)).entry == {"number": number}
    with pytest.raises(Exception, match="already exists"):
        stale_log.publish({"number": -1})


def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    batches = [
        ([(1, "a"), (2, "b"), (2, "c")], []),
        ([(2, "d"), (3, "e")], []),
        ([], [1, 9]),
        ([(1, "f"), (1, "g")], [1, 3]),
        ([(3, "h")], [2]),
    ]
    expected = []
    for upserts, deleted_keys in batches:
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.merge(
            create_df(spark, "key int, x string", upserts),
            create_df(spark, "key int", zip(deleted_keys)),
        )
        changed_keys = {key for key, _ in upserts} | set(deleted_keys)
        expected = sorted(
            [row for row in expected if row[0] not in changed_keys] + upserts
        )
        assert to_sorted_rows(table.read()) == expected
        assert len(table.journal.entry["layers"]) <= 3


def test_small_merges_do_not_rewrite_large_base_and_expired_folders_are_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "KEPT_ENTRIES", 2)
    base_df = spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS x")
    KeyedTable(spark, str(tmp_path), ["key"]).replace(base_df.limit(1))
    (previous_run_dir,) = tmp_path.glob("data-*")
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(base_df)
    (base_layer,) = table.journal.entry["layers"]
    for key in range(17):
        deletes_df = create_df(spark, "key bigint", [(100 + key,)])
        table.merge(
            create_df(spark, "key bigint, x string", [(key, "new")]), deletes_df
        )

    current_layers = table.journal.entry["layers"]
    assert current_layers[0] == base_layer and len(current_layers) <= layers.MAX_LAYERS
    folders_on_disk = {folder.name for folder in tmp_path.glob("data-*")}
    assert folders_on_disk == {
        previous_run_dir.name,
        *(layer["folder"] for layer in current_layers),
    }
    assert to_sorted_rows(
        table.read().selectExpr("count(*)", "count_if(x = 'new')")
    ) == [(19_983, 17)]
    filtered_df = table.read(only=create_df(spark, "key int", [(5000,)]))
    assert to_sorted_rows(filtered_df) == to_sorted_rows(base_df.filter("key = 5000"))
    assert (
        sum(base_layer["folder"] in file for file in filtered_df.inputFiles())
        == 1
        < base_layer["buckets"]
    )
    assert to_sorted_rows(table.read(only=base_df.limit(0))) == []


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(create_df(spark, "key int, x string", [(1, "old")]))
    monkeypatch.setattr(CommitLog, "publish", stop)
    with pytest.raises(Stopped):
        table.merge(create_df(spark, "key int, x string", [(1, "new")]))
    assert to_sorted_rows(KeyedTable(spark, str(tmp_path), ["key"]).read()) == [
        (1, "old")
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
