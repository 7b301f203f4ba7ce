"""I/O for input tables, file formats and versioned output directories."""
