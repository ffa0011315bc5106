"""Construction permit repair: backfill project and works codes by licence lookup and name matching."""
