"""Sources: stored tables, landed CSV files, their decoding and parsing, and
the typed loads that turn parsed files into base tables."""
