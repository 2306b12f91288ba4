"""Batch jobs that maintain the warehouse tables. All are safe to rerun after an interruption."""
