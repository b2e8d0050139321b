"""Restartable maintenance jobs that modify stored tables in place."""
