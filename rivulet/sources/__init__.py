"""Readers for the message log, landing folders, text sockets and stored tables."""
