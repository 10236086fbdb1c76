"""Structured Streaming jobs over the landing folder.

Files are ingested as they land, read as whole lines that each micro-batch binds by
their own file's header, and checkpointed so a restarted stream resumes where it stopped.
"""
