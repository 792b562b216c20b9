"""Readers of landed data and writers to the lake."""
