"""Jobs that read, write and combine operators: loads, exports, refreshes, reports."""
