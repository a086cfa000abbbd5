"""DataFrame-to-DataFrame operators over landed records and clean observations."""
