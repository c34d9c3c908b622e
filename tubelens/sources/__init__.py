"""Readers of landed tables and API response envelopes, and the lake's writers."""
