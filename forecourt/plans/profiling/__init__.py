"""Data profiling for the staged feed before it is loaded."""
