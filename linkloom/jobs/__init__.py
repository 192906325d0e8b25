"""File-based batch jobs. None of them overwrites existing output."""
