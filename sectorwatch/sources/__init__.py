"""Readers for report files, landed tables and exported results."""
