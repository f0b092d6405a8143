"""Readers and writers: input tables, CSV folders, restart-safe outputs and the event database."""
