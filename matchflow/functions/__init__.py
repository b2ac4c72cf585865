"""Column-level building blocks: document parsing, validation rules, header fields and text parsing."""
