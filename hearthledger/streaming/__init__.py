"""Structured Streaming jobs that process fieldwork data and revisions as they arrive.

Each `start_*` function takes streams and an output directory, which also holds the checkpoint, so
restarting with the same directory resumes the query. It processes the available data and stops, or
keeps running if given an `interval`. Each `stream_*` job processes the available data in a survey
directory and returns the stored result. No job uses a watermark, so late revisions always count.
"""
