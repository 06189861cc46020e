SELECT line_id, table_name, verdict, record_id FROM export_verdicts
