"""Readers for input tables and for landed archives, workbooks, delimited text and web pages."""
