"""Sources and sinks: feeds, shipped lists, extract folders, CSV."""
