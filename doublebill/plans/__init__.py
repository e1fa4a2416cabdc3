"""End-to-end batch jobs that take paths, write their results and are safe to rerun."""
