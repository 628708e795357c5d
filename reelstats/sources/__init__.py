"""Reading and writing: typed tables, landed text lines and result folders."""
