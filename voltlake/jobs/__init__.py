"""Batch jobs that write and maintain the stored tables."""
