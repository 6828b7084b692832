"""Tests for output folders, named files and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from leadmill.concurrency import run_concurrently
from leadmill.settings import MissingSettingError
from leadmill.sources.tables import (
    MissingTableError,
    read_table,
    get_or_create_working_copy,
)
from leadmill.storage import output_folder
from leadmill.storage.named_files import (
    MAX_NAME_BYTES,
    sanitize_file_name,
    write_account_files,
)
from leadmill.storage.output_folder import (
    InputChangedError,
    OutputFolder,
    ConcurrentRunError,
)
from leadmill.storage.scratch import scratch_scope, get_scratch_root, stage
from tests.support.tables import (
    assert_same_rows,
    read_csv_parts,
    read_rows,
    to_tuples,
    write_table,
)


def test_run_output_is_committed_atomically(spark, out):
    with OutputFolder(spark, out) as output:
        output.replace("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), OutputFolder(spark, out) as output:
        output.append("numbers", spark.range(2, 4))
        output.replace("more", spark.range(1))
        assert output.read("numbers").count() == 4
        raise ZeroDivisionError
    reopened = OutputFolder(spark, out)
    assert list(reopened.tables) == ["numbers"]
    assert_same_rows(reopened.read("numbers"), [(0,), (1,)])


def test_table_can_be_overwritten_from_its_own_rows(spark, out):
    with OutputFolder(spark, out) as output:
        output.replace("numbers", spark.range(3))
    previous_locations = output.locations("numbers")
    with OutputFolder(spark, out) as output:
        assert (
            output.replace("numbers", output.read("numbers").filter("id > 0")).count
            == 2
        )
    assert output.unused_folders() == previous_locations


def test_second_concurrent_run_fails_to_commit(spark, out):
    first = OutputFolder(spark, out)
    second = OutputFolder(spark, out)
    first.report("run", name="first")
    second.report("run", name="second")
    first.commit()
    with pytest.raises(ConcurrentRunError):
        second.commit()
    assert OutputFolder(spark, out).reports == {"run": {"name": "first"}}


def test_upserts_replace_all_rows_with_matching_keys_and_are_compacted(
    spark, out, monkeypatch
):
    monkeypatch.setattr(output_folder, "MAX_UPSERT_FOLDERS", 3)
    expected = {}
    for version, keys in enumerate([(1, 1, 2), (1, 3), (3, 3, 4), (2,), (4, 5)]):
        with OutputFolder(spark, out) as output:
            output.upsert(
                "rows",
                spark.range(1).selectExpr(
                    f"explode(array({str(list(keys))[1:-1]})) AS key", f"{version} AS v"
                ),
                ["key"],
            )
        expected |= {key: [(key, version)] * keys.count(key) for key in keys}
        assert_same_rows(
            output.read("rows"), [row for rows in expected.values() for row in rows]
        )
        assert len(output.locations("rows")) <= 3


def test_csv_export_round_trip_preserves_values(spark, out):
    values = [
        "",
        " pad\t",
        "a,b",
        'say "hi"',
        '"',
        "line\nbreak",
        "cr\r\nlf",
        "lone\r",
        "back\\",
        "#hash",
        "NA",
        "007",
        "😀",
    ]
    with OutputFolder(spark, out) as output:
        output.export_csv(
            "export",
            spark.createDataFrame(
                [(value, "x") for value in values], "a string, b string"
            ).coalesce(1),
        )
    assert read_csv_parts(*output.locations("export")) == [
        [["a", "b"], *[[value, "x"] for value in values]]
    ]
    assert to_tuples(output.read("export").fillna("")) == [
        (value, "x") for value in values
    ]


def test_appending_to_working_copy_leaves_input_unchanged(spark, awkward, out):
    input_rows = read_rows(awkward, "list_members")
    with OutputFolder(spark, out) as output:
        output.append(
            "list_members", get_or_create_working_copy(output, awkward, "list_members")
        )
    assert read_table(spark, out, "list_members").count() == 2 * len(input_rows)
    assert read_rows(awkward, "list_members") == input_rows
    with pytest.raises(MissingTableError):
        read_table(spark, out, "crm_contacts")


@pytest.mark.parametrize(
    "file_name", ["list_members.parquet", "list_members.parquet/part.parquet"]
)
def test_working_copy_detects_replaced_input(spark, tmp_path, out, file_name):
    write_table(tmp_path / file_name, "list_members", [{"contact_id": 1}])
    with OutputFolder(spark, out) as output:
        output.append(
            "list_members",
            get_or_create_working_copy(output, str(tmp_path), "list_members"),
        )
    write_table(tmp_path / file_name, "list_members", [{"contact_id": 2}])
    with pytest.raises(InputChangedError):
        read_table(spark, out, "list_members")


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: stage(outer_df))
    assert outer_df.count() == 3
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in scoped_df.inputFiles()
    )


def test_sanitized_file_names_prevent_path_traversal_and_collisions(spark, out):
    names = [
        "Messe Süd (1).csv",
        "../up.csv",
        "..%2Fup.csv",
        "/etc/x",
        "..",
        "a\\b\0",
        "x.gz",
        "ü" * 300 + "1",
        "ü" * 301 + "1",
    ]
    files_df = spark.createDataFrame(
        [(7, name, name.encode()) for name in names],
        "account_id long, file_name string, content binary",
    )
    saved_df = write_account_files(files_df, OutputFolder(spark, out).path)
    assert [
        Path(out, path).read_bytes().decode() for *_, path in to_tuples(saved_df)
    ] == names
    written_paths = [path for path in Path(out).parent.rglob("*") if path.is_file()]
    assert {path.parent for path in written_paths} == {Path(out, "7")}
    assert {path.name: path.read_bytes().decode() for path in written_paths} == {
        sanitize_file_name(name): name for name in names
    }
    assert sanitize_file_name(names[0]) == names[0]
    assert max(len(path.name.encode()) for path in written_paths) <= MAX_NAME_BYTES


def test_staged_files_are_written_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
