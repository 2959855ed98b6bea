"""Transform sensor events into scored readings, monitoring tables and reports."""
