"""Statement-, job- and table-level lineage extracted from the logged SQL."""
