"""Table definitions, sources and sinks."""
