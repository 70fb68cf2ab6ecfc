"""Readers for messages, text files, CSV backups and directories of Parquet tables."""
