"""Bronze ingestion, and maintenance of Bronze tables and their cursors."""
