"""Table sources: landed tables, API responses and the live fetch job."""
