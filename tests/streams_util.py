"""Helpers that lay table rows out as files arriving one after another."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq


def new_dir(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"logmill-{prefix}-")


def write_arrivals(table: pa.Table, folder: str, groups: list[pa.Table], start: int = 0,
                   stamp: float = 1_700_000_000.0) -> list[str]:
    """Write each group as its own Parquet file with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, part in enumerate(groups, start=start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(part.cast(table.schema), path)
        os.utime(path, (stamp + i * 10, stamp + i * 10))
        paths.append(path)
    return paths


def split_rows(table: pa.Table, n: int) -> list[pa.Table]:
    """``n`` consecutive slices of the table's rows."""
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit marker so the next start replays that batch,
    as after a failure between the sink write and the commit."""
    commits = os.path.join(checkpoint, "commits")
    ids = sorted(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(ids[-1])))
    crc = os.path.join(commits, f".{ids[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
