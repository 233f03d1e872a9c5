"""Reading and writing tables: scans, the landing zone, and layer writers."""
