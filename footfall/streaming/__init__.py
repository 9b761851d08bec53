"""Structured Streaming jobs. Each stores its checkpoint and output under one root directory.

Page views may arrive arbitrarily late, so no watermark can bound a state store. State is kept in
Parquet tables instead, where it can be queried and where partial aggregation before the shuffle
handles hot keys.
"""
