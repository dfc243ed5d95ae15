"""I/O for the table store, CSV files, legacy archives and the shared working folder."""
