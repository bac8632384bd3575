"""Readers for the raw feed tables, CSV feed files and exchanged reports."""
