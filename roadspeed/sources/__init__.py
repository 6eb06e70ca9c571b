"""Readers and writers for the landed tables, the event log and the speed index."""
