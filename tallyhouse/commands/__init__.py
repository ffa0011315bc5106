"""CLI subcommands. Each is a thin wrapper that maps its options to job arguments."""
