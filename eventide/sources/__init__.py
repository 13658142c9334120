"""Readers and writers: feed tables, line folders, the message topic,
ordered replays of finite tables, and labelled sinks."""
