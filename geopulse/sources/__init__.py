"""Readers and writers: landed tables, the post feed, the message topic and stores."""
