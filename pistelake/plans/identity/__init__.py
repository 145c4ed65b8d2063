"""Entity resolution: conflicts between names and registration numbers (UIDs), typos, and duplicate results."""
