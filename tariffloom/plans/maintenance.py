"""Compact the batch folders of state tables to keep reads fast."""

from tariffloom.sources import files
from tariffloom.sources.state import TableSet, get_batch_version

# A stream compacts its recent batches after this many commits.
COMMITS_PER_MERGE = 50


def merge_batches(tables: TableSet, recent_only: bool = False) -> list[str]:
    """Compact each table into one batch and return the folders that are no longer referenced.

    With ``recent_only``, append-only tables keep their previously compacted batches, so the cost
    does not grow with table age. Unused folders written by this run are deleted by the next
    compaction, which gives readers time to finish. Those from earlier runs are only reported.
    """
    for folder in find_unused_folders(tables):
        files.delete_owned_folder(tables.spark, folder)

    compacted_version = tables.marks.get("merged_at", 0) if recent_only else 0
    changes, retained_batches = {}, {}
    for table, batches in tables.batches.items():
        retained_batches[table] = [
            batch
            for batch in batches
            if not table.key and get_batch_version(batch) <= compacted_version
        ]
        if len(batches_to_compact := batches[len(retained_batches[table]) :]) > 1:
            changes[table] = tables.versioned(table, batches_to_compact).hint(
                "rebalance"
            )
    tables.commit(
        changes,
        {"merged_at": tables.version + 1},
        replace=changes,
        keep=retained_batches,
    )
    return find_unused_folders(tables)


def compact_if_due(tables: TableSet) -> None:
    """Compact recent batches once the commit threshold is reached. Call between micro-batches."""
    if tables.version - tables.marks.get("merged_at", 0) >= COMMITS_PER_MERGE:
        merge_batches(tables, recent_only=True)


def find_unused_folders(tables: TableSet) -> list[str]:
    """Return the folders of superseded and uncommitted batches, which are safe to delete."""
    active_batches = {batch for batches in tables.batches.values() for batch in batches}
    older_batches = (
        batch
        for batch in tables.batch_folders()
        if get_batch_version(batch) < tables.version
    )
    return [
        f"{tables.root}/{batch}"
        for batch in older_batches
        if batch not in active_batches
    ]
