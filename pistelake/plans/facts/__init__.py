"""Fact tables flattened from the nested results (placings, entries and bouts) and their audits."""
