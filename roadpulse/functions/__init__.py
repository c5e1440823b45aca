"""Column expressions shared by the parsers and the message renderers."""
