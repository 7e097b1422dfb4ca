from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from reelgauge.concurrency import run_concurrently
from reelgauge.storage.database import Database
from reelgauge.storage.folders import get_shared_folder
from reelgauge.storage.lineage import materialize, scratch_scope
from reelgauge.storage.sinks import export_delimited
from reelgauge.storage.versions import VersionedTable
from tests.support import assert_same_rows

SCHEMA = "id int, name string"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.master": "yarn"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context))
    conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert (
        get_shared_folder(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///shared"
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    with scratch_scope(spark):
        outer_path = write_scratch_file()
        with scratch_scope(spark):
            inner_paths = [
                write_scratch_file(),
                *run_concurrently(spark, write_scratch_file),
            ]
            assert all(path.exists() for path in inner_paths)
        assert not any(path.exists() for path in inner_paths)
        assert outer_path.exists()


def test_export_writes_unquoted_values_and_overwrites_existing_output(frame, tmp_path):
    export_delimited(frame(SCHEMA, [(9, "old")]), f"{tmp_path}/report")
    export_delimited(frame(SCHEMA, [(1, 'a "b" '), (None, None)]), f"{tmp_path}/report")
    text = "".join(part.read_text() for part in (tmp_path / "report").glob("part-*"))
    assert sorted(text.splitlines()) == ['1|a "b" ', "|"]


def test_versioned_table_applies_upserts_and_deletes_across_compaction(
    spark, frame, tmp_path
):
    table, expected = (
        VersionedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_after=2),
        {},
    )
    for step in range(6):
        changes = [
            (step, f"new {step}", False),
            (0, f"zero {step}", False),
            (step - 2, None, True),
        ]
        changes = list({change[0]: change for change in changes}.values())
        table.apply(frame(f"{SCHEMA}, removed boolean", changes))
        expected |= {key: name for key, name, _ in changes}
        assert_same_rows(table.read(), [row for row in expected.items() if row[1]])
    required_paths = [urlparse(path).path for path in table.read(before=5).inputFiles()]
    assert table.superseded()
    assert not any(
        path.startswith(tuple(table.superseded())) for path in required_paths
    )


def test_failed_write_preserves_previous_table_version(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(frame(SCHEMA, [(1, "old")]))
    failing_col = when(col("id") < 3, "new").otherwise(
        raise_error(lit("executor lost"))
    )
    with pytest.raises(Exception, match="executor lost"):
        table.apply(
            spark.range(4).select(col("id").cast("int"), failing_col.alias("name"))
        )
    assert_same_rows(table.read(), [(1, "old")])
    table.apply(frame(SCHEMA, [(2, "later")]))
    assert_same_rows(table.read(), [(1, "old"), (2, "later")])


def test_create_managed_recovers_existing_files_in_new_catalog(spark, frame, tmp_path):
    old_db = Database.create(spark, str(tmp_path), "before_restart")
    old_db.create_managed("films", SCHEMA, partition_by="name")
    old_db.insert("films", frame(SCHEMA, [(1, "a")]))
    new_db = Database.create(spark, str(tmp_path), "after_restart")
    new_db.create_managed("films", SCHEMA, partition_by="name")
    new_db.insert("films", frame(SCHEMA, [(2, "b")]))
    assert_same_rows(new_db.read("films"), [(1, "a"), (2, "b")])


def test_export_raises_on_embedded_newline_instead_of_splitting_row(frame, tmp_path):
    with pytest.raises(Exception, match="line break"):
        export_delimited(frame(SCHEMA, [(1, "two\nlines")]), f"{tmp_path}/export")
