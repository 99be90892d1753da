"""Data sources and sinks: tables, HTML and CSV text, and databases."""
