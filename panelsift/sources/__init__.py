"""Readers and writers: tables in a folder, CSV selections and FASTA files."""
