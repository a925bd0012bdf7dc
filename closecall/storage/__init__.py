"""Storage for job outputs and intermediate data. Existing files are never overwritten."""
