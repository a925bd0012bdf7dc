"""Helpers for checking what a job reads and writes by accessing table files without Spark."""

from pathlib import Path

import pyarrow.parquet as pq


def count_rows_on_disk(folder: Path | str) -> int:
    """Count rows in all Parquet files under a folder, including tombstones and older versions."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def corrupt_files(
    folder: Path | str, subfolder: str = ".", *, keep_schema: bool = False
) -> None:
    """Corrupt the Parquet files under every matching subfolder so that reading them fails."""
    files = set(Path(folder).glob(f"**/{subfolder}/**/*.parquet"))
    assert files
    for file in files:
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        footer = content[-footer_size:] if keep_schema else b""
        file.write_bytes(footer.rjust(len(content), b"\xff"))
