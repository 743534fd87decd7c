"""Workflow usage reports, mostly derived from the task log."""
