"""Structured Streaming jobs over landing folders of invoice lines and
delivered feed rows. Every job keeps its progress in a checkpoint folder,
so a restarted job resumes where it stopped and writes nothing twice."""
