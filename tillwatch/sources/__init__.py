"""Readers for the inbox, its text files and workbooks, and the operational tables."""
