"""Jobs: the library's operators composed over stored tables and logs."""
