"""Structured Streaming jobs over file-based input feeds.

No job uses a watermark, because rows can arrive weeks late and none may be dropped. Each job stores
its checkpoint alongside its output and resumes from it when restarted with the same directories.
"""
