"""Tables that exist only while a block runs."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from sqlpipes.llm.groups import save, temporary


def folder_of(rows) -> Path:
    return Path(rows.inputFiles()[0].removeprefix("file://")).parent.parent


def test_temporary_table_goes_after_its_block(spark):
    with temporary(spark.range(5), "short-lived") as rows:
        folder = folder_of(rows)
        assert sorted(r.id for r in rows.collect()) == [0, 1, 2, 3, 4]
    assert not folder.exists() and folder.parent.exists()


def test_temporary_table_goes_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), temporary(spark.range(1), "short-lived") as rows:
        folder = folder_of(rows)
        raise ZeroDivisionError
    assert not folder.exists()


def test_saved_table_leaves_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    before = shuffle_files()
    save(spark.range(1000).repartition(3, "id"), "dealt")
    # Files are deleted in the background.
    until = time.time() + 10
    while shuffle_files() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
