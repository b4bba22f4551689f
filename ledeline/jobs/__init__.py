"""Jobs that write persistent output and are safe to rerun after an interruption."""
