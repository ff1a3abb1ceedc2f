"""Batch jobs that read sources and warehouse tables, apply operators and write the results."""
