"""Readers: broker records (batch and stream), relational tables and stored zones."""
