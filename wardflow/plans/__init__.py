"""Batch jobs for the clinic warehouse, from extraction to published data marts and reports."""
