"""Jobs that follow delivered files as they arrive (Structured Streaming)."""
