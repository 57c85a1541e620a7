"""Data quality audits for errors in submitted forms and data that reports drop or obscure."""
