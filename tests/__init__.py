"""Tests for flatlake. All listings, pages and titles in the test data are synthetic."""
