"""DataFrame-to-DataFrame operators over landed lines and silver rows."""
