"""Sources (tables, delimited text lines, workbooks) and sinks (published datasets)."""
