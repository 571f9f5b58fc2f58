"""Readers and writers: input tables, ZIP archives, text exchange formats, keyed stores."""
