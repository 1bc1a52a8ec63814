"""Generic DataFrame operators, independent of the wish, name and consignment note domains."""
