"""DataFrame operators. None of them reads or writes a named table."""
