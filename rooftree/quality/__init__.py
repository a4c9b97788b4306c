"""Data quality: the check suite run on every refresh, plus detailed audits of tables, files and series."""
