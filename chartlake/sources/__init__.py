"""I/O for directories, tables, catalogs, saved reports and the tag queue."""
