"""Flow diagrams of each job's latest successful runs, as nodes, links and JSON files."""
