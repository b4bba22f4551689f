"""Command-line interface that runs the library's jobs against persistent storage."""
