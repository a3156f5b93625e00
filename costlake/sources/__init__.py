"""Readers: stored tables, report files, object listings and API pages."""
