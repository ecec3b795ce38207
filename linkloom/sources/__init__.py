"""I/O for line-delimited files, lane directories, versioned tables and scratch space."""
