"""Test inputs replayed as several ordered micro-batches."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq


def split_table(src_dir: str, dst_dir: str, table: str, order_col: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Write ``table`` into ``dst_dir`` as ordered part files ``table-NNN.parquet``, oldest first.

    Only parts ``start..stop-1`` are written, so a test can deliver the rest later.
    """
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by(order_col)
    n = data.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(dst_dir, exist_ok=True)
    stop = parts if stop is None else stop
    for i in range(start, stop):
        path = os.path.join(dst_dir, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
