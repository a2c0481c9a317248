"""Generic DataFrame operators, independent of the freight and campaign domains."""
