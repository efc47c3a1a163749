"""Generic DataFrame-to-DataFrame operators with no banking-specific logic."""
