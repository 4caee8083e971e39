"""Readers and writers for exports, stores, saved models and logs."""
