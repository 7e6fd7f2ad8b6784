"""I/O for stored tables, incoming CSV files, published layers and scratch storage."""
