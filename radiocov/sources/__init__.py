"""Readers and writers for input tables, directories, archives, XML, CSV and the warehouse."""
