"""Source table schemas, readers and writers."""
