"""Maintenance jobs that repair and reorganize tweet tables. Each is safe to interrupt and rerun."""
