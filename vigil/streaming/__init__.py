"""Streaming jobs and the watermark model they follow."""
