"""Load, update and read the published warehouse."""
