"""Read, validate, convert and archive the portal's exports."""
