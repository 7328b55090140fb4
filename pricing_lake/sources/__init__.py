"""Data sources and storage: input files, versioned tables and scratch space."""
