"""Row-level column expressions for numbers, locations, JSON lines, HTML and language detection."""
