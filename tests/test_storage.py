"""Tests for metadata files and scratch directories."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import settings, collect_sorted_values
from tierhouse import VersionedTable, optimize
from tierhouse.errors import ConcurrentWriteError
from tierhouse.scratch import clear_scratch, save
from tierhouse.session import run_in_parallel
from tierhouse.storage import NumberedJsonLog, storage_of


@pytest.fixture(params=["path", "file URI", "other file system"])
def place(request, spark, tmp_path):
    """Return a Spark session and a directory it can access. Hadoop's viewfs simulates a cluster file system."""
    if request.param != "other file system":
        return spark, str(tmp_path) if request.param == "path" else f"file:{tmp_path}"
    session = spark.newSession()
    mount_table = tmp_path.name.replace("_", "")
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./lake", tmp_path.as_uri()
    )
    return session, f"viewfs://{mount_table}/lake"


def test_published_file_is_never_overwritten(place):
    session, base_dir = place
    storage = storage_of(session)
    storage.publish_text(base_dir, "note", "first é")
    with pytest.raises(ConcurrentWriteError):
        storage.publish_text(base_dir, "note", "second")
    assert storage.read_text(f"{base_dir}/note") == "first é"


def test_table_works_on_any_file_system(place):
    session, base_dir = place
    table = VersionedTable(session, f"{base_dir}/data/table")
    table.append(session.range(4, numPartitions=2))
    assert optimize(table).file_count == 1
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2, 3]
    assert collect_sorted_values(table.history(), "operation") == ["append", "optimize"]


def test_json_log_counts_and_reads_entries_across_directories(spark, tmp_path):
    log = NumberedJsonLog(spark, str(tmp_path))
    for index in range(130):
        assert NumberedJsonLog(spark, str(tmp_path)).count() == log.count() == index
        log.write(index, f'{{"n": {index}}}')
    assert collect_sorted_values(log.read_all(range(98, 102), "n int"), "n") == [
        98,
        99,
        100,
        101,
    ]


def test_discard_deletes_only_directories_created_in_current_run(spark, tmp_path):
    storage = storage_of(spark)
    owned_dir = storage.new_folder(str(tmp_path), "step")
    Path(owned_dir).mkdir()
    assert not storage.discard(str(tmp_path)) and not storage.discard(f"{owned_dir}/..")
    assert (
        storage.discard(owned_dir)
        and tmp_path.exists()
        and not Path(owned_dir).exists()
    )


def test_intermediate_results_are_written_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    with settings(session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
    saved = save(session.range(3))
    assert saved.row_count == 3 and Path(saved.folder).parent == tmp_path
    clear_scratch(session)
    assert list(tmp_path.iterdir()) == []


def test_run_in_parallel_finishes_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda divisor: results.append(6 // divisor), [0, 1, 2], workers=1
        )
    assert results == [6, 3]
