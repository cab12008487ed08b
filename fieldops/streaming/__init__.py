"""Structured Streaming jobs: order-change refresh and the annotation change feed."""

from fieldops.streaming.annotation_feed import merge_edits, start_annotation_feed
from fieldops.streaming.refresh_stream import merge_changes, start_refresh_stream

__all__ = ["merge_changes", "merge_edits", "start_annotation_feed", "start_refresh_stream"]
