"""The operational tables, their change feeds and their text exports."""
