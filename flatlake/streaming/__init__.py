"""Structured Streaming jobs. Each processes all available input and then stops.

Progress is checkpointed inside the lake and every write is idempotent, so a restarted job neither
loses nor duplicates rows. Rows may arrive out of order and arbitrarily late, which is why none of
the jobs uses a watermark.
"""
