"""Readers and writers: input tables, lake layers and message logs."""

from tickflow.sources.lake import Lake, append_layer, overwrite_layer, read_layer
from tickflow.sources.messages import publish_messages, read_message_log, read_message_stream
from tickflow.sources.tables import InputTables, read_landed_json

__all__ = [
    "InputTables",
    "Lake",
    "append_layer",
    "overwrite_layer",
    "publish_messages",
    "read_landed_json",
    "read_layer",
    "read_message_log",
    "read_message_stream",
]
