"""Readers and writers: Parquet tables, databases, folders of files and folders of JSON documents."""
