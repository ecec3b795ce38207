"""Structured Streaming jobs that process files as they arrive and resume from checkpoints.

None of them uses a watermark, because lines can arrive weeks late and must still be processed.
"""
