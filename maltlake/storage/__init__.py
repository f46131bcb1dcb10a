"""Data lake directories and tables, with overwrite operations that prevent data loss."""
