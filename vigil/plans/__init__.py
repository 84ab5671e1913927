"""Jobs: the operators wired to the stored tables, one function per report or load."""
