"""Raw table schemas, raw readers and the versioned table store."""
