"""Reading and writing tables, raw text files and reports."""
