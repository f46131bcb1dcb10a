"""Batch jobs for the data lake. Each processes one or more days and is safe to rerun after an interruption at any point."""
