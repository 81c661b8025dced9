"""Files of sorted hashes: many at a time, and whole ones only."""

from __future__ import annotations

import os
import resource

import numpy as np
import pytest

from trip_analytics.llm.hash_files import map_bytes, write_arrays


def test_more_files_are_mapped_than_may_be_open(tmp_path):
    for part in range(300):
        write_arrays(f"{tmp_path}/part-{part}", np.full(3, part, np.uint64))
    write_arrays(f"{tmp_path}/part-0")
    soft, hard = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (max(map(int, os.listdir("/proc/self/fd"))) + 50, hard))
    try:
        files = [map_bytes(f"{tmp_path}/part-{part}").view(np.uint64) for part in range(300)]
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, (soft, hard))
    assert [f.tolist() for f in files] == [[], *([part] * 3 for part in range(1, 300))]


class Lost:
    """An array that can't be read."""

    def __array__(self, *_, **__):
        raise OSError("lost")


def test_an_attempt_that_fails_leaves_the_file_as_it_was(tmp_path):
    write_arrays(f"{tmp_path}/part", np.arange(4))
    with pytest.raises(OSError):
        write_arrays(f"{tmp_path}/part", np.arange(9), Lost())
    assert map_bytes(f"{tmp_path}/part").view(np.int64).tolist() == [0, 1, 2, 3]
