"""Streaming forms of the stateful operators: per-key state processors for
``transformWithStateInPandas`` and micro-batch jobs that carry a global
watermark."""
