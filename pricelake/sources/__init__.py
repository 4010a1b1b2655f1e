"""Raw table schemas, readers, payload parsing and file sinks."""
