"""Incremental streaming exports with exactly-once semantics across restarts."""
