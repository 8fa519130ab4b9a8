"""Structured Streaming jobs: the rating log, export lines and archives as streams.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch's output to a folder named after the batch id, replacing that
folder if the batch is replayed.  A stop at any point followed by a restart
on the same folders therefore neither loses nor repeats input.
"""
