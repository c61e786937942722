"""parkpulse: theme-park wait-time snapshots as Spark tables.

Landed newline-delimited JSON payloads (park catalogs and per-park ride waits)
are resolved to their current file versions, flattened into typed silver
tables, kept current by full, incremental or streaming refresh, and analysed
with DataFrame jobs.  Everything runs on Spark's public DataFrame API.
"""

from parkpulse.session import configure, work_root

__all__ = ["configure", "work_root"]
