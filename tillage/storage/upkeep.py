"""Routine table maintenance that jobs run after writing."""

from __future__ import annotations

from tillage.storage.compaction import compact
from tillage.storage.table import Table
from tillage.storage.vacuum import vacuum

# Only files below this fraction of the target size are compacted right away. Writes already size their
# output, and rewriting every file that misses the target would double the cost of every large job.
_TINY_FILE_RATIO = 1 / 16


def maintain(table: Table) -> None:
    """Compact the table's tiny files, then vacuum it."""
    compact(table, small_share=_TINY_FILE_RATIO)
    vacuum(table)
