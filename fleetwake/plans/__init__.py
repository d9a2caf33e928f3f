"""End-to-end batch jobs that read files or tables and write their results."""
