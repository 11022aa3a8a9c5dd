"""Identity resolution: match customer records that describe the same person and build golden records."""
