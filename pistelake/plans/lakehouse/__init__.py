"""Resumable end-to-end pipelines from bronze to the reports."""
