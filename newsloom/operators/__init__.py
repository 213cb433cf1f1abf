"""DataFrame operators. They perform no file I/O other than checkpointing."""
