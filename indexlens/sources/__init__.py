"""Raw table schemas, scans, HTML snapshot extraction and feed loaders."""
