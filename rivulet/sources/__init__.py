"""Sources: tables, text, delimited log files and message feeds."""
