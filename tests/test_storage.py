from pathlib import Path
from types import SimpleNamespace

import pytest

from starledger.operators.frames import create_local_table
from starledger.storage.releases import ConcurrentPublishError, Release, publish_table
from starledger.storage.scratch import (
    CHECKPOINT_SETTING,
    discard_materialized,
    materialize,
    materialize_each,
    create_scratch_folder,
    scratch_scope,
)
from tests.support import collect_sorted


def numbers(spark, *rows):
    return create_local_table(spark, rows, "number long, part int")


def test_draft_tables_are_published_atomically(spark, folder):
    draft = Release.open(spark, folder).draft()
    draft.replace("left", numbers(spark, (1, 1)))
    draft.replace("right", numbers(spark, (2, 1)))
    assert Release.open(spark, folder).tables == {}
    draft.publish()
    assert set(Release.open(spark, folder).tables) == {"left", "right"}


def test_releases_provide_snapshot_isolation(spark, folder):
    first_df = publish_table(folder, "numbers", numbers(spark, (1, 1)))
    publish_table(folder, "numbers", numbers(spark, (2, 1)))
    assert (
        collect_sorted(first_df)
        == collect_sorted(Release.open(spark, folder, 1).read("numbers"))
        == [(1, 1)]
    )
    assert collect_sorted(Release.open(spark, folder).read("numbers")) == [(2, 1)]
    with pytest.raises(LookupError):
        Release.open(spark, folder, 3)


def test_append_replaces_only_the_specified_files(spark, folder):
    draft = Release.open(spark, folder).draft()
    df = numbers(spark, (1, 1), (2, 1), (3, 11), (4, 3))
    draft.replace(
        "numbers", df.repartitionById(5, df[0].cast("int")), partition_by="part"
    )
    draft.note("numbers", last_key=4)
    draft = draft.publish().draft()
    file_by_number = {
        row[0]: row.file for row in draft.read_with_files("numbers").collect()
    }
    draft.append(
        "numbers",
        numbers(spark, (5, 1), (6, 2)),
        replacing=[file_by_number[1], file_by_number[4]],
    )
    assert collect_sorted(draft.added("numbers")) == [(5, 1), (6, 2)]
    assert collect_sorted(draft.publish().read("numbers")) == [
        (2, 1),
        (3, 11),
        (5, 1),
        (6, 2),
    ]
    assert Release.open(spark, folder).tables["numbers"].notes == {"last_key": 4}


def test_empty_partitioned_table_preserves_schema(spark, folder):
    draft = Release.open(spark, folder).draft()
    draft.replace("numbers", numbers(spark), partition_by="part")
    assert draft.publish().read("numbers").dtypes == numbers(spark).dtypes


def test_superseded_folders_exclude_in_progress_writes(spark, folder):
    old_file, *_ = publish_table(folder, "numbers", numbers(spark, (1, 1))).inputFiles()
    publish_table(folder, "numbers", numbers(spark, (2, 1)))
    Release.open(spark, folder).draft().replace("numbers", numbers(spark, (3, 1)))
    (superseded,) = Release.open(spark, folder).superseded_folders()
    assert Path(superseded).name == Path(old_file).parent.name


def test_concurrent_publish_rejects_stale_draft(spark, folder):
    stale_draft = Release.open(spark, folder).draft()
    stale_draft.replace("numbers", numbers(spark, (1, 1)))
    publish_table(folder, "numbers", numbers(spark, (2, 1)))
    with pytest.raises(ConcurrentPublishError):
        stale_draft.publish()
    assert collect_sorted(Release.open(spark, folder).read("numbers")) == [(2, 1)]


def test_materialized_tables_stay_in_checkpoint_folder_until_discarded(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "unrelated").touch()
    materialized_df = materialize(numbers(session, (1, 1)))
    assert all(tmp_path.name in file for file in materialized_df.inputFiles())
    with scratch_scope():
        materialize_each({"one": materialized_df, "other": materialized_df})
        assert len(list(tmp_path.iterdir())) == 4
    assert collect_sorted(materialized_df) == [(1, 1)]
    discard_materialized(materialized_df)
    assert [path.name for path in tmp_path.iterdir()] == ["unrelated"]


def test_scratch_folder_requires_checkpoint_folder_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "stage"
        )
