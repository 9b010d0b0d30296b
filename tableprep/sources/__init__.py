"""File and database readers, and storage for job outputs."""
