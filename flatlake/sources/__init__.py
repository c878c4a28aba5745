"""I/O for input tables, lake directories, Bronze files, CSV exports and scratch space."""
