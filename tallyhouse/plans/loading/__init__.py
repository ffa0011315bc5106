"""Table loading: idempotent appends, atomic overwrites and database transfers."""
