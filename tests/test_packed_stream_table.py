"""Stream tables packed between, during and after micro-batches."""

import os
from collections import Counter

import pytest

from feedsmith.streaming.packed import StreamTable


class Numbers:
    """A stream of numbers, one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, str(folder), 0
        os.makedirs(self.folder)

    def add(self, *batches):
        for numbers in batches:
            self.files += 1
            with open(f"{self.folder}/{self.files:04d}.csv", "w") as f:
                f.writelines(f"{n}\n" for n in numbers)
            os.utime(f.name, (1_700_000_000 + self.files,) * 2)

    def stream(self):
        return self.spark.readStream.schema("n int").option("maxFilesPerTrigger", 1).csv(self.folder)


@pytest.fixture()
def feed(spark, tmp_path):
    return Numbers(spark, tmp_path / "feed")


@pytest.fixture()
def table(spark, tmp_path):
    return StreamTable(spark, f"{tmp_path}/table")


def numbers(df):
    return Counter(r.n for r in df.collect())


def test_compaction_between_runs_keeps_every_row_once(feed, table, tmp_path):
    ckpt = f"{tmp_path}/ckpt"
    with pytest.raises(FileNotFoundError):
        table.read()
    feed.add([1, 1, 2], [3], [4, 5])
    table.append(feed.stream(), ckpt).awaitTermination()
    before = table.read()
    assert table.compact() == 3 and len(table.read().inputFiles()) == 1
    # A reader that started before the compaction goes on with the old files.
    assert numbers(before) == numbers(table.read()) == Counter([1, 1, 2, 3, 4, 5])
    feed.add([6], [1])
    table.append(feed.stream(), ckpt).awaitTermination()
    assert numbers(table.read()) == Counter([1, 1, 1, 2, 3, 4, 5, 6])
    assert table.compact() == 3 and table.compact() == 0
    assert len(table.read().inputFiles()) == 1 and numbers(table.read()) == Counter([1, 1, 1, 2, 3, 4, 5, 6])
    assert table.delete_replaced() == [] and len(os.listdir(table.path)) == 1
    assert numbers(table.read()) == Counter([1, 1, 1, 2, 3, 4, 5, 6])


def test_broken_compaction_changes_nothing(spark, feed, table, tmp_path):
    feed.add([1], [2], [3])
    table.append(feed.stream(), f"{tmp_path}/ckpt").awaitTermination()
    table.compact()
    packed = table.parts()[0].folder.replace("file:", "")
    os.remove(f"{packed}/_SUCCESS")
    assert len(table.parts()) == 3 and numbers(table.read()) == Counter([1, 2, 3])
    assert table.compact() == 3 and numbers(table.read()) == Counter([1, 2, 3])


def test_full_files_are_left_alone(feed, table, tmp_path):
    ckpt = f"{tmp_path}/ckpt"
    feed.add(range(20_000))
    table.append(feed.stream(), ckpt).awaitTermination()
    size = sum(os.path.getsize(f.replace("file://", "")) for f in table.read().inputFiles())
    feed.add([1], [2])
    table.append(feed.stream(), ckpt).awaitTermination()
    first = table.parts()[0]
    assert table.compact(file_bytes=size) == 2
    assert table.parts()[0] == first and len(table.parts()) == 2


def test_batch_repeated_after_a_restart_is_stored_once(spark, feed, table, tmp_path):
    ckpt = f"{tmp_path}/ckpt"

    def counted():
        return feed.stream().dropDuplicates(["n"])

    feed.add([1, 2], [2, 3])
    table.append(counted(), ckpt).awaitTermination()
    table.compact()
    # As if the run had ended after storing the last batch, but before noting it.
    os.remove(f"{ckpt}/commits/1")
    os.remove(f"{ckpt}/commits/.1.crc")
    feed.add([3, 4])
    table.append(counted(), ckpt).awaitTermination()
    assert numbers(table.read()) == Counter([1, 2, 3, 4])


def test_other_runs_folders_are_reported_not_deleted(spark, feed, table, tmp_path):
    feed.add([1], [2])
    table.append(feed.stream(), f"{tmp_path}/ckpt").awaitTermination()
    later = StreamTable(spark, table.path)
    later.compact()
    assert len(later.delete_replaced()) == 2 and len(os.listdir(table.path)) == 3
