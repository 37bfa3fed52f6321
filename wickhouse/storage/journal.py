"""Journal of each load's starting watermark, so the next run can resume an interrupted load."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from wickhouse.storage import files
from wickhouse.storage.table import Table

_FINISHED_MARKER = ".finished"


@contextmanager
def journaled(table: Table, watermark: int) -> Iterator[int]:
    """Record a load of ``table`` from ``watermark`` as in progress until the block succeeds.

    Yields the effective starting watermark: the minimum across this load and all unfinished loads.
    """
    spark = table.spark
    journal_dir = table.side_folder("loads")
    current_entry = f"{watermark}_{uuid.uuid4().hex}"
    names = set(files.visible_names(spark, journal_dir))
    unfinished = [
        name
        for name in names
        if name.removesuffix(_FINISHED_MARKER) + _FINISHED_MARKER not in names
    ]
    files.touch(spark, files.join_path(journal_dir, current_entry))
    yield min(int(name.partition("_")[0]) for name in [current_entry, *unfinished])
    for name in unfinished:
        files.touch(spark, files.join_path(journal_dir, name + _FINISHED_MARKER))
    file_system, entry_path = files.hadoop_path(
        spark, files.join_path(journal_dir, current_entry)
    )
    file_system.delete(entry_path, False)
