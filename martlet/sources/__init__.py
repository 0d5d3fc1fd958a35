"""Raw table schemas, scans, seeds and stored tables."""
