"""The three core jobs: exit-lane counts, the speeding report and segment speeds.

Their transformations accept reports as either a batch DataFrame or a watermarked stream.
"""
