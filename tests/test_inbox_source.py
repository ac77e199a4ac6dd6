import os
import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark import cloudpickle

from sheetledger.sources.files import FileClient, qualify_path, escaped, unescape_path
from sheetledger.sources.inbox import (
    TEMP_FILE_PATTERN,
    ArrivalReader,
    Inbox,
    ListingReader,
    list_files,
)
from sheetledger.sources.workbooks import Uploads
from tests.builders import EDGE_CASE_FILE_NAMES, write_files


def to_relative_names(paths, root: Path) -> list[str]:
    return sorted(
        os.fsdecode(unescape_path(path)).removeprefix(f"file:{root}/") for path in paths
    )


def write_inbox_files(folder: Path, *names: str) -> None:
    # File timestamps have a resolution of a few milliseconds, so wait to get a distinct one.
    time.sleep(0.03)
    write_files(folder, dict.fromkeys(names, b"x"))


def read_batch_paths(reader: ArrivalReader, start: dict, end: dict) -> list[str]:
    pages = (
        page
        for partition in reader.partitions(start, end)
        for page in reader.read(partition)
    )
    return sorted(
        path.removeprefix(f"{reader.inbox.root}/")
        for page in pages
        for path in page["path"].to_pylist()
    )


def test_escaping_round_trips_and_preserves_ordinary_names():
    fragments = [b"", b"%", b"25", b"E9", b"\xe9", "é".encode(), b"\xed\xa0\x80", b"20"]
    names = {
        first + second + third
        for first in fragments
        for second in fragments
        for third in fragments
    }
    assert {unescape_path(escaped(name)) for name in names} == names and len(
        set(map(escaped, names))
    ) == len(names)
    assert [escaped(name) for name in ("100% é %20".encode(), b"r\xe9vis\xe9")] == [
        "100% é %20",
        "r%E9vis%E9",
    ]


def test_lists_and_reads_files_with_edge_case_names(spark, tmp_path):
    root = tmp_path / os.fsdecode(b"bo\xeete [1], %E9")
    write_files(
        root,
        {
            name: {"Notes": {"A1": index}}
            for index, name in enumerate(EDGE_CASE_FILE_NAMES)
        },
    )
    uploads = Uploads.from_folder(spark, root)
    paths = {
        int(row.value): row.path
        for row in uploads.cells.join(uploads.files, "workbook_id").collect()
    }
    assert [
        to_relative_names([paths[index]], root)[0] for index in sorted(paths)
    ] == EDGE_CASE_FILE_NAMES
    non_temp_names = to_relative_names(
        (row.path for row in list_files(spark, root, TEMP_FILE_PATTERN).collect()), root
    )
    assert set(EDGE_CASE_FILE_NAMES) - set(non_temp_names) == {
        "budget 2nd.part",
        ".x.crc",
    }


def test_list_files_accepts_single_file_and_raises_on_missing_folder(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, {"a*.xlsx": b"abc", "ab.xlsx": b""})
    os.utime(tmp_path / "a*.xlsx", ns=(5, 5))
    monkeypatch.chdir(tmp_path)
    assert (
        qualify_path(spark, "./a*.xlsx")
        == qualify_path(spark, f"file://{tmp_path}/a*.xlsx")
        == f"file:{tmp_path}/a*.xlsx"
    )
    assert list(map(tuple, list_files(spark, "a*.xlsx").collect())) == [
        (f"file:{tmp_path}/a*.xlsx", 5, 3)
    ]
    assert list_files(spark.newSession(), tmp_path).count() == 2
    with pytest.raises(FileNotFoundError):
        list_files(spark, tmp_path / "mistyped")


@pytest.mark.parametrize(("subfolder", "share_depth"), [("", 1), ("2024/", 2)])
def test_flat_folder_listing_is_paginated_across_all_partitions(
    tmp_path, subfolder, share_depth
):
    names = sorted(["top.xlsx", *(f"{subfolder}{index}.xlsx" for index in range(800))])
    reader = ListingReader(
        Inbox(
            f"file:{write_files(tmp_path, dict.fromkeys(names, b''))}",
            4,
            share_depth,
            50,
        )
    )
    partition_pages = [
        [page["path"].to_pylist() for page in reader.read(partition)]
        for partition in reader.partitions()
    ]
    assert all(
        3 <= len(pages) <= 5 and max(map(len, pages)) == 50 for pages in partition_pages
    )
    assert (
        to_relative_names(
            (path for pages in partition_pages for page in pages for path in page),
            tmp_path,
        )
        == names
    )


def test_listing_includes_file_symlinks_and_skips_broken_or_circular_links(tmp_path):
    write_files(tmp_path, {"a": b""})
    for name, target in {
        "link": "a",
        "broken": "gone",
        "self": "self",
        "circle": ".",
    }.items():
        (tmp_path / name).symlink_to(target)
    assert to_relative_names(
        (file.path for file in Inbox(f"file:{tmp_path}").files()), tmp_path
    ) == ["a", "link"]


def test_file_client_writes_lists_and_reads_remote_files(tmp_path):
    client = FileClient()
    paths = ["s3a://made-up/in/_a: é.xlsx", "s3a://made-up/in/deep/%25E9"]
    client._systems["s3a://made-up"] = fs.LocalFileSystem(), str(tmp_path)
    for path in paths:
        client.write(path, path.encode())
    assert sorted(file.path for file in client.walk("s3a://made-up/in")) == paths
    assert [client.map(path).to_pybytes().decode() for path in paths] == paths
    assert (tmp_path / "in/deep/%E9").exists() and not client.exists(
        "s3a://made-up/out"
    )


def test_batch_contains_only_files_between_offsets(tmp_path):
    reader = ArrivalReader(Inbox(f"file:{tmp_path}", n_shares=4))
    assert reader.latestOffset() == reader.initialOffset()
    write_inbox_files(tmp_path, *map(str, range(100)))
    first_offset = reader.latestOffset()
    assert reader.latestOffset() == first_offset and len(str(first_offset)) < 200
    write_inbox_files(tmp_path, "new")
    second_offset = reader.latestOffset()
    write_inbox_files(tmp_path, "7", *(f"later {index}" for index in range(20)))
    assert len(reader.partitions(first_offset, second_offset)) == 1
    assert read_batch_paths(reader, reader.initialOffset(), first_offset) == sorted(
        set(map(str, range(100))) - {"7"}
    )
    assert [
        name
        for name in read_batch_paths(reader, first_offset, second_offset)
        if not name.isdigit()
    ] == ["new"]
    third_offset = reader.latestOffset()
    assert {"7", "later 0"} <= set(
        read_batch_paths(reader, second_offset, third_offset)
    )
    write_inbox_files(tmp_path, "last")
    assert read_batch_paths(reader, third_offset, reader.latestOffset()) == ["last"]


@pytest.mark.parametrize("n_shares_after_restart", [4, 3])
def test_detects_old_files_in_folder_moved_into_inbox(tmp_path, n_shares_after_restart):
    write_inbox_files(tmp_path / "elsewhere", "old")
    write_inbox_files(tmp_path / "inbox", "recent")
    start = ArrivalReader(Inbox(f"file:{tmp_path}/inbox", n_shares=4)).latestOffset()
    (tmp_path / "elsewhere").rename(tmp_path / "inbox/moved")
    reader = ArrivalReader(Inbox(f"file:{tmp_path}/inbox", n_shares_after_restart))
    end = reader.latestOffset()
    assert end["arrived_ns"] == start["arrived_ns"] and "moved/old" in read_batch_paths(
        reader, start, end
    )


def test_source_runs_on_executors_without_package_installed(tmp_path):
    pickled_reader = cloudpickle.dumps(
        ListingReader(Inbox(f"file:{write_files(tmp_path, {'a': b''})}", n_shares=1))
    )
    executor_script = (
        "import pickle, sys; sys.modules['sheetledger'] = None; reader = pickle.load(sys.stdin.buffer); "
        "assert [len(page) for page in reader.read(*reader.partitions())] == [1]"
    )
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=pickled_reader,
        cwd=tmp_path,
        check=True,
    )
