"""Planning certificates: parses variable fields and free-text building size descriptions into a fixed schema."""
