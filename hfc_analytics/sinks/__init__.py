"""Output sinks: CSV, stored tables, bulk files and a search index. Each file format can be read back."""
