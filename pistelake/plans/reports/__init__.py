"""Reports on wins, participation and data completeness, built from the silver tables."""
