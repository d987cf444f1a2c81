"""Stage jobs that write tables and log their runs."""
