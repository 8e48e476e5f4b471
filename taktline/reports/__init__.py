"""Read-only reports on data quality, lines, equipment, operators and products."""
