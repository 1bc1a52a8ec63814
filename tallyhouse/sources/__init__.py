"""Readers for text folders, Kafka topics and archived tables."""
