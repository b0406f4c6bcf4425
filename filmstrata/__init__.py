"""A Bronze/Silver/Gold data lake of popular-movie snapshots, built and analysed with Spark."""

__version__ = "0.1.0"
