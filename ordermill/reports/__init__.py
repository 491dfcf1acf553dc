"""Dashboard reports, pages and filter options."""
