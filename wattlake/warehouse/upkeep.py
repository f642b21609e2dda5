"""Dataset maintenance: compact small files and find unreferenced load folders."""

from collections import Counter

from wattlake.files import Folder
from wattlake.warehouse.store import LOAD_FOLDER_PREFIX, Dataset, Transaction

MAX_LOADS_PER_PERIOD = 4


def compact(dataset: Dataset, max_loads: int = MAX_LOADS_PER_PERIOD) -> Dataset:
    """Compact partitions fragmented across more than ``max_loads`` loads into a few sorted files."""
    with Transaction(dataset) as transaction:
        for segment in dataset.segments:
            load_counts = Counter((part.member, part.period) for part in segment.parts)
            fragmented_parts = {
                part
                for part in segment.parts
                if load_counts[part.member, part.period] > max_loads
            }
            if fragmented_parts:
                df = dataset.scan(segment.only(lambda part: part in fragmented_parts))
                transaction.rewrite(segment.table, fragmented_parts, df)
    return transaction.result


def find_unreferenced_folders(dataset: Dataset) -> list[str]:
    """Return the load folders not referenced by this version: those superseded or left by aborted runs.

    They can be removed once no job is writing to the dataset or reading an older version.
    """
    referenced = {part.write for segment in dataset.segments for part in segment.parts}
    names = Folder(dataset.spark, dataset.path).names()
    return [
        f"{dataset.path}/{name}"
        for name in names
        if name.startswith(LOAD_FOLDER_PREFIX) and name not in referenced
    ]
