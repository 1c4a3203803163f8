"""Schema definitions, readers and restart-safe sinks."""
