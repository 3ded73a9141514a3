"""Structured Streaming jobs: reports kept current as rows arrive.

Every job reads a table as a file stream in stored order, keeps its state in a
checkpoint, and publishes after each micro-batch. Restarting from the same
checkpoint resumes after the last committed batch, so no row is lost or
counted twice. Published outputs are written per batch id, so a batch that is
re-run after a failure rewrites its own output instead of adding to it.
"""
