"""Extract pages, cleaned text, segments and fields from planning documents."""
