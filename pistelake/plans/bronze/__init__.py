"""Bronze layer profiling: ingested documents, schema drift, and records that the silver tables cannot use."""
