"""Batch jobs. Each writes to a warehouse or directory and is safe to rerun if interrupted."""
