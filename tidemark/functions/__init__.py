"""Column builders: JSON access, times, identity keys, strict numbers."""
