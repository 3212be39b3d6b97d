"""Table scans, landing-file scans and document fetches."""
