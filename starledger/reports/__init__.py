"""Standard business reports, the summary report, and natural-language questions."""
