"""DataFrame operators over landed records and the stored results table."""
