"""Writers for tables, text reports and the message topic."""
