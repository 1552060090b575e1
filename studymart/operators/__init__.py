"""Generic DataFrame operators, independent of the learning platform's data model."""
