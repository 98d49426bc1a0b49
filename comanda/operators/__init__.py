"""Generic DataFrame operators that know nothing about restaurants."""
