"""Test the location and cleanup of scratch data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from helpgauge.sources.folders import ScratchSpace, materialize, create_workspace


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert checkpoint_dir.removeprefix("file:") in file


def test_create_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_workspace(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_staging_cleanup_preserves_existing_and_published_files(home, tmp_path):
    home.write_note("earlier.txt", "kept")
    with home.draft() as staging_dir:
        for name in ("first", "second"):
            (staging_dir / name).write_note("note.txt", name)
        assert (staging_dir / "first").publish_as(home / "published")
        assert not (staging_dir / "second").publish_as(home / "published")
    contents = {
        path.relative_to(tmp_path): path.read_text() for path in tmp_path.rglob("*.txt")
    }
    assert contents == {
        Path("earlier.txt"): "kept",
        Path("published/note.txt"): "first",
    }


def test_discard_preserves_caller_provided_dir(home):
    (home / "given").create()
    (home / "given").discard()
    assert (home / "given").exists()


def test_scratch_data_is_deleted_on_release_or_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        stored_dfs = [scratch.store(spark.range(3, numPartitions=1)) for _ in range(2)]
        files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in stored_dfs]
        scratch.release(stored_dfs[0])
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()
