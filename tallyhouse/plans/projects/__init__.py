"""Project-level reporting across permits, approvals, staff and certificates."""
