"""File-based batch jobs that are safe to rerun after an interruption."""
