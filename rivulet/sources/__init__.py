"""Readers that turn topic logs, raw broker bytes and HTTP requests into records."""
