"""Batch jobs that write their results to an output directory and are safe to rerun."""
