"""Request log analysis for the results service, used to tune the loader's request rate and retry policy."""
