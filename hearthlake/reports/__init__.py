"""Read-only reports. Each takes a ``Database`` and returns a DataFrame."""
