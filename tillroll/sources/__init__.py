"""Readers and writers: the raw tables, uploaded CSV lists, exports and versioned outputs."""
