"""Build, write, read and validate XML audit filings."""
