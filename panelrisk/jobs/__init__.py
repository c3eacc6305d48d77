"""Batch jobs that execute plans and write their results and reports to a workspace."""
