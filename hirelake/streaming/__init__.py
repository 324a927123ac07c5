"""Streaming jobs that update tables incrementally from the stage event log, without a full refresh.

Events can arrive months late or with mistyped years, so any watermark would drop valid data and these jobs use none.
Per-event and per-application state is kept in the target table instead of the streaming state store.
"""
