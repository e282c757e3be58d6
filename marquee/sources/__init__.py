"""Readers for the loaded tables, the listings API source, reply screening and parsing, and the landing buckets."""
