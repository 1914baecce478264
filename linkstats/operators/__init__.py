"""DataFrame operators: capture, reports, link-table changes and slugs."""
