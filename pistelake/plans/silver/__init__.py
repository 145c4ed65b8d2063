"""Build the three typed silver tables from bronze, and merge, compact and export them."""
