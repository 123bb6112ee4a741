"""Jobs that write, merge into and refresh stored tables."""
