"""Writers for the job outputs: reports as text folders, snapshots as tables."""
