"""End-to-end plans: the batch billing run, snapshots and stored tables."""
