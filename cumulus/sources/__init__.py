"""Readers and writers: raw tables, typed text exports, and table maintenance."""
