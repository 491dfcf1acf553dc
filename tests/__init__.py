"""Test suite for ordermill."""
