"""Store a table's distinct dates in a sidecar file, so computing splits avoids a table scan."""

import datetime as dt
from collections.abc import Iterable

from closecall.storage.files import Folder

# Parquet readers ignore this file because of its leading underscore.
CALENDAR_FILE = "_calendar"


def write_calendar(folder: Folder, name: str, dates: Iterable[dt.date]) -> None:
    """Create a calendar file with one ISO date per line, in ascending order."""
    folder.create_text(name, "".join(f"{date}\n" for date in sorted(dates)))


def read_calendar(folder: Folder, name: str) -> list[dt.date]:
    """Read the dates from a file written by ``write_calendar``."""
    return list(map(dt.date.fromisoformat, folder.read_text(name).split()))
