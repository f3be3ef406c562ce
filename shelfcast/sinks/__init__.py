"""Writers for feed files, reports, patch requests and state."""
