SELECT * FROM latest_changes
