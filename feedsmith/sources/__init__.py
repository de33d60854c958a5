"""Readers and writers: source tables, landed topic files, snapshots, JDBC."""
